from qualitas.llm import licences as L

# Notices worded unlike any the classifier is trained on.
HELD_OUT = {
    "Copyright 2015 Jane Roe. Licensed under the Apache License, Version 2.0": "apache",
    "This library is released under the MIT License": "mit",
    "This program is licensed under the GNU General Public License, version 2": "gpl",
    "The pictures are licensed under CC BY-NC 3.0": "creative_commons_noncommercial",
    "Copyright 1999 by the publisher. All rights reserved.": "all_rights_reserved",
}


def test_notices_are_found_and_ordinary_lines_are_not(spark):
    plain = [f"The {a} was {b} and the work of the {c} is not free" for a in ("house", "school", "public") for b in ("old", "new", "open") for c in ("city", "state", "king")]
    texts = [f"{plain[i]}\n\n{notice}\n{plain[i + 1]}" for i, notice in enumerate(HELD_OUT)] + plain + [None, "", "Mit.", "the", "of " * 50_000, "reserved"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, LINE int")
    got = {(r.doc_id, r.line): r.family for r in L.find_licences(docs).collect()}
    assert got == {(i, 2): family for i, family in enumerate(HELD_OUT.values())}
    assert L.find_licences(docs.limit(0)).count() == 0


GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""


def test_wrapped_notices_are_found_once(spark):
    plain = [f"The {a} was {b} and the\nwork of the {c} is not free" for a in ("house", "school", "public") for b in ("old", "new", "open") for c in ("city", "state", "king")]
    wrapped = [(GPL, "gpl"), (BSD, "bsd"), (MIT, "mit")]
    marked = [("\n".join(f"{mark} {line.strip()}" for line in text.split("\n")), family) for text, family in wrapped for mark in ("#", " *", "//")]
    texts = [f"{plain[0]}\n\n{text}\n\n{plain[1]}" for text, _ in wrapped + marked]
    docs = spark.createDataFrame(list(enumerate(texts + plain)), "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.family) for r in L.find_licences(docs).collect())
    assert got == [(i, 3, family) for i, (_, family) in enumerate(wrapped + marked)]
