import re

import pytest

from brasa.llm.licences import NOTICES, find_notices, licence_notices

# Notices and lines around them are made up for the test.
TEXTS = [
    (1, "Some prose.\nReleased under the MIT license\nmore"), (2, "licensed under cc by-nc 4.0!"), (3, None), (4, ""), (5, "\n \n...\n"),
    (6, 'Intro.\n\nLicensed under the Apache License, Version 2.0\n(the "License"); you may not use this file except\nin compliance '
        "with the License. You may obtain a copy\nof the License at http://www.apache.org/licenses/LICENSE-2.0\n\nCode."),
    (7, "The license was lost under the bridge.\n" * 300), (None, "Released under the MIT License."), (7, "License"),
    (8, "Released under the MIT License. And " + "very long " * 40_000),
]


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:])) or {tuple(words)}


def test_notices_equal_a_full_comparison(spark):
    want = set()
    for key, text in TEXTS:
        blocks = [b for b in re.split(r"\n\s*\n", text or "") if "\n" in b.strip("\n")]
        for at, passage in enumerate((text or "").split("\n") + blocks):
            if not re.search(r"[^\W_]", passage):
                continue
            a = pairs(passage)
            scored = [(-2 * len(a & pairs(w)) / (len(a) + len(pairs(w))), name) for name, w in NOTICES]
            if -min(scored)[0] >= 0.8:
                want.add((key, at, min(scored)[1], round(-min(scored)[0], 9)))
    docs = spark.createDataFrame([(*t, "x", 1) for t in TEXTS], "doc_id long, text string, licence string, n int")
    notices = spark.createDataFrame(NOTICES, "licence string, wording string")
    got = find_notices(docs, notices).collect()
    assert {(r.doc_id, r.at, r.licence, round(r.dice, 9)) for r in got} == want and len(want) == 5
    assert find_notices(docs.limit(0), notices).count() == 0


def test_notices_among_other_words(spark, tmp_path):
    gpl = wording("GPL-3.0", "This program").split()
    lines = [" ".join(gpl[i:i + 9]) for i in range(0, len(gpl), 9)]
    # Made up for the test.
    rows = [(1, "# Copyright 2024 Example\n#\n# " + "\n# ".join(lines) + "\n#\n# This program comes without any warranty at all, and "
                "nobody answers for what it does.\n# See the licence for more of that.\nimport os"),
            (2, "Copyright 2024 Example. Released under the MIT License. All rights reserved."),
            (3, "It was released under the bridge, and the license was lost."), (4, None), (5, ""), (6, "released"),
            (7, "Released under the MIT License. " + "Some more words. " * 5 + "Licensed under CC BY 4.0. And so on, and on.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = licence_notices(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(1, "GPL-3.0"), (2, "MIT"), (7, "CC-BY-4.0"), (7, "MIT")]
    assert all(r.dice == 1 for r in got)


def wording(licence, start):
    return next(w for name, w in NOTICES if name == licence and w.startswith(start))


BSD_START = wording("BSD-2-Clause OR BSD-3-Clause", "Redis") + """
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. """
BSD_2 = wording("BSD-2-Clause", "Redis")

# Copies of public notices, with line breaks and comment marks as source files have them.
CLOSE_WORDINGS = {
    "GPL-2.0": [wording("GPL-2.0", "This program")], "GPL-3.0": [wording("GPL-3.0", "This program")],
    "LGPL-2.1": [wording("LGPL-2.1", "This")], "LGPL-3.0": [wording("LGPL-3.0", "This")], "AGPL-3.0": [wording("AGPL-3.0", "This")],
    "BSD-2-Clause": [BSD_START + BSD_2],
    "BSD-3-Clause": [BSD_START + BSD_2.replace("This software", "3. " + wording("BSD-3-Clause", "Neither") + " This software")],
}


@pytest.fixture(scope="module")
def named(spark, tmp_path_factory):
    folder, rows = tmp_path_factory.mktemp("close"), []
    for n, (text,) in enumerate(CLOSE_WORDINGS.values()):
        words = text.split()
        comment = "".join(f"# {' '.join(words[i:i + 11])}\n" for i in range(0, len(words), 11))
        rows += [(3 * n, text), (3 * n + 1, f"# example.py, made up for the test\n#\n{comment}import os\n"),
                 (3 * n + 2, text.replace("redistribute it", "redistribute and share it"))]
    spark.createDataFrame(rows + rows[:1], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return licence_notices(spark, str(folder)).collect()


@pytest.mark.parametrize("n,licence", list(enumerate(CLOSE_WORDINGS)))
def test_close_wordings_are_told_apart(named, n, licence):
    start = ["BSD-2-Clause OR BSD-3-Clause"] if licence.startswith("BSD") else []
    for doc_id in range(3 * n, 3 * n + 3):
        assert sorted(r.licence for r in named if r.doc_id == doc_id) == sorted([licence, *start])


def test_a_notice_on_a_line_of_its_own_comes_once(spark, tmp_path):
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore prose.\n\nLicensed under\nCC BY 4.0.\n"), (None, "Licensed under CC BY-SA 4.0.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.begin, r.end, r.licence) for r in licence_notices(spark, str(tmp_path)).collect()}
    assert got == {(1, 1, 6, "MIT"), (1, 8, 14, "CC-BY-4.0"), (None, 0, 7, "CC-BY-SA-4.0")}
