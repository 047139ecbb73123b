from qualitas.llm import line_templates as L


def own(i, n=30):
    return " ".join(f"{chr(97 + i)}{chr(97 + j % 26)}x" for j in range(n))


def test_recurring_lines_go_and_the_rest_stays(spark):
    notice = "please read our terms before you use this site today"
    texts = [f"{own(i)}\n{notice}\n\npage {i} of 90" for i in range(6)]
    texts += [f"{own(i)}\nposted in the general section by {name} with no other comments yet" for i, name in enumerate(["ann", "bo lee", "cy"][:1] * 1 + ["dee", "eve"], 6)]
    texts += [own(20)] * 4 + [f"{own(21)}\n{own(22)}", f"{own(22)}\n{own(23)}", None, "", "\n\n", "5 6 7", "5 6 8", "5 6 9", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, _id string")
    got = {r.doc_id: r.text for r in L.drop_recurring_lines(docs).collect()}
    want = dict(enumerate(texts))
    for i in range(1, 6):
        want[i] = f"{own(i)}\n"
    for i in (7, 8):
        want[i] = own(i)
    assert got == want
    assert L.drop_recurring_lines(docs.limit(0)).columns == docs.columns
    assert L.drop_recurring_lines(docs.limit(0)).count() == 0


def test_copies_are_left_to_document_deduplication(spark):
    texts = [f"{own(1)}\n{own(2)}\n{own(3)}\n{own(4)}\n{own(5)}\nversion {c}" for c in "abcd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.text for r in L.drop_recurring_lines(docs).collect()) == texts


def test_passages_inside_lines_go(spark):
    passage = " ".join(f"{own(k, 11)[:-1]}." for k in (20, 21, 22, 23))
    phrase = "that was all there was to say."
    texts = [f"{own(i, 40)}. {passage} {own(i + 8, 40)}.\n{own(i, 9)}. {phrase} été {own(i + 8, 9)}" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in L.drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert got == texts[:1] + [t.replace(f"{passage} ", "") for t in texts[1:]]


def test_near_copies_keep_their_sentences(spark):
    sentences = [f"{own(k, 12)}." for k in range(20)]
    texts = [" ".join([*sentences[:i], f"{own(i, 10)} changed here.", *sentences[i + 1:]]) for i in range(0, 20, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.text for r in L.drop_recurring_lines(docs).collect()) == sorted(texts)


def test_lines_of_linked_templates_stay_once(spark):
    # Line 5 shares its end with lines 1 and 2 and its beginning with lines 6 and 7.
    front, middle, back = ("one of the alpha bravo charlie", "delta echo foxtrot golf", "lima mike november oscar")
    lines = {1: f"{front} hotel india juliet kilo {back}", 2: f"{front} papa quebec romeo sierra {back}", 5: f"{front} {middle} {back}",
             6: f"{front} {middle} tango uniform victor whiskey", 7: f"{front} {middle} xray yankee zulu amber"}
    lines |= {i: "the same eleven words stand in each of these texts here" for i in (8, 9, 10)}
    docs = spark.createDataFrame([(i, f"{own(i, 40)}\n{line}\n{own(i + 11, 40)}") for i, line in lines.items()], "doc_id long, text string")
    got = "\n".join(r.text for r in L.drop_recurring_lines(docs).collect())
    assert got.count(lines[8]) == 1
    for part in (front, middle, back):
        assert part in got
    assert all(own(i, 40) in got for i in lines)


def test_short_lines_stay(spark):
    texts = [f"{own(i)}\n{{\n  return x\n}}\nYes.\n" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.text for r in L.drop_recurring_lines(docs).collect()) == sorted(texts)


def test_long_passages_go_from_short_pages(spark):
    # The passage has no punctuation and makes up most of every text.
    passage = " ".join(own(k, 26) for k in range(12, 17))
    texts = [f"{own(i, 45)} {passage} {own(i + 6, 45)}" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in L.drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert got[0] == texts[0]
    for text, i in zip(got[1:], range(1, 5)):
        assert own(i, 45) in text and own(i + 6, 45) in text
        assert len(text.split()) < 90 + 60
