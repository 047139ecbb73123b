from qualitas.llm import decontamination as D

QUESTION = "Maria buys 12 apples for 3 dollars each and gives Tom half of them. How many of the 12 apples does Maria keep for herself?"


def test_leaks(spark):
    filler = " ".join(f"filler{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    other = QUESTION.replace("Maria", "Olga").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = QUESTION.replace("12 apples for", "9 apples for").replace("does Maria", "does Peter")
    docs = [(1, f"{filler} {QUESTION} {filler}", True), (2, f"{filler}\n{other}", False), (3, f"{mixed} {filler}", False), (4, filler, None),
            (5, None, None), (6, "", None), (7, QUESTION.replace(" ", "\n"), True), (7, QUESTION, True), (8, "short one", None),
            (9, (filler + " ") * 100 + QUESTION, True), (10, "What is the answer ?", True)]
    docs = spark.createDataFrame([(i, t, v, "x") for i, t, v in docs], "doc_id long, text string, want boolean, item_id string")
    benchmark = spark.createDataFrame([(5, QUESTION), (9, QUESTION), (6, "short one"), (7, None), (None, ""), (8, "What is the answer?"), (3, "what IS the real answer")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in D.benchmark_leaks(docs, benchmark).collect()}
    assert got == {(r.doc_id, 5): r.want for r in docs.where("want is not null and doc_id < 10").collect()}
    clean = D.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 8, 10]
    assert D.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert D.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_one_odd_value_does_not_hide_a_copy(spark):
    typo = QUESTION.replace("does Maria", "does Mariia")
    two_numbers = QUESTION.replace("12 apples for 3 dollars", "40 apples for 7 euros").replace("the 12", "the 35").replace("Maria", "Olga")
    # Every value that the question repeats is a different one each time.
    chance = "Is Olga older than Peter now?"
    docs = spark.createDataFrame([(1, typo), (2, two_numbers), (3, chance)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, QUESTION), (6, "Is Maria older than Maria now?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in D.benchmark_leaks(docs, benchmark).collect()} == {(1, 5, False), (2, 5, False)}


def test_inserted_and_dropped_words_do_not_split_a_copy(spark):
    question = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(50)).split()
    inserted = question[:17] + ["really"] + question[17:34] + ["quite"] + question[34:]
    dropped = question[:16] + question[17:33] + question[34:]
    apart = question[:16] + ["other"] * 200 + question[16:32] + ["other"] * 200 + question[32:48]
    docs = spark.createDataFrame([(i, " ".join(["before"] * n + words)) for i, (n, words) in enumerate(
        [(n, words) for n in (0, 5, 20, 33) for words in (inserted, dropped, apart)])], "doc_id long, text string")
    got = D.benchmark_leaks(docs, spark.createDataFrame([(1, " ".join(question))], "item_id long, text string")).collect()
    assert {(r.doc_id, round(r.share * 43), r.verbatim) for r in got} == {(i, 29 if i % 3 == 0 else 27, True) for i in range(12) if i % 3 < 2}


def test_copies_in_any_case_and_script(spark):
    chinese, russian = "小明有12个苹果，他给了小红一半，请问小明还剩几个苹果？", "Сколько яблок осталось у Маши после того, как она отдала Пете половину?"
    docs = [(1, QUESTION.lower(), True), (2, QUESTION.upper(), True), (3, f"前面的话。{chinese}后面的话。", True), (4, russian.upper(), True),
            (5, QUESTION.lower().replace("12", "40"), False), (6, "今天天气很好，我们一起去公园散步吧。", None), (7, chinese.replace("12", "30"), False)]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, chinese), (3, russian)], "item_id long, text string")
    got = D.benchmark_leaks(spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string"), benchmark).collect()
    item = {1: 1, 2: 1, 3: 2, 4: 3, 5: 1, 7: 2}
    assert {(r.doc_id, r.item_id, r.verbatim) for r in got} == {(i, item[i], v) for i, _, v in docs if v is not None}
    assert all(r.share == 1 for r in got)
