"""Licence lookup of whole texts and notices."""

from pathlib import Path

import pytest

from formcast.llm import licenses
from formcast.llm.license_texts import LICENSE_TEXTS

MIT = next(text for name, _, text in LICENSE_TEXTS if name == "MIT")


def test_licences_match_in_any_spelling_and_layout(spark):
    rows = [
        (1, MIT, "MIT", []),
        (2, f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{MIT}".upper(), "MIT", []),
        (3, MIT.replace("sublicense", "sub-licence").replace(" ", "  "), "MIT", []),
        (4, MIT + " And more.", None, []),
        (5, "Text.\n  licensed under the apache licence version 2.0\nText.", None, ["Apache-2.0"]),
        (6, "It is licensed under CC BY 4.0, they say.", None, []),
        (7, None, None, []),
        (8, "", None, []),
        (8, "", None, []),
        (None, "w " * 50_000, None, []),
        *((20 + i, text, name, []) for i, (name, _, text) in enumerate(LICENSE_TEXTS)),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _, _ in rows], "doc_id long, text string, license string")
    known = licenses.known_licenses(spark)
    found = licenses.find_licenses(docs, known).collect()
    order = lambda row: (row[0] or 0, row[1] or "")
    assert sorted(((r.doc_id, r.license, r.notices) for r in found), key=order) == sorted(((i, name, n) for i, _, name, n in rows), key=order)
    assert licenses.find_licenses(docs.limit(0), known).count() == 0


# The wording of the University of California, with its own title, holder and numbering.
BSD_OF_A_UNIVERSITY = """The 3-Clause BSD License

Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
 * Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
 * Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""


def recognised(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()
    return [r.license for r in sorted(found, key=lambda r: r.doc_id)]


def test_titles_holders_and_reserved_rights_do_not_count(spark):
    texts = [
        BSD_OF_A_UNIVERSITY,
        f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\nAll rights reserved.\n\n{MIT}",
        f"{BSD_OF_A_UNIVERSITY}\n\nCommercial use is forbidden.",
        "MIT License",
    ]
    assert recognised(spark, texts) == ["BSD-3-Clause", "MIT", None, None]


def test_text_of_title_words_may_be_of_any_length(spark):
    # Made-up texts.
    assert recognised(spark, ["the " * 50_000, "license " + "a license " * 50_000, "The new MIT or Expat software license " * 2 + MIT]) == [None, None, "MIT"]


def test_changed_terms_are_not_recognised(spark):
    # Made-up changes to the terms, and a holder who is named throughout.
    own = BSD_OF_A_UNIVERSITY.replace("The Regents of the University of California.", "2021 Zed Tools, Ltd.")
    own = own.replace("the University nor", "Zed Tools, Ltd nor").replace("THE REGENTS AND", "ZED TOOLS, LTD AND").replace("THE REGENTS OR", "ZED TOOLS, LTD OR")
    texts = [
        own,
        BSD_OF_A_UNIVERSITY.replace("THE REGENTS OR CONTRIBUTORS BE", "THE REGENTS, EXCEPT FOR GROSS NEGLIGENCE OR WILFUL DECEIT, BE"),
        BSD_OF_A_UNIVERSITY.replace("of the University nor", "of the University, which must be paid for each use, nor"),
    ]
    assert recognised(spark, texts) == ["BSD-3-Clause", None, None]


def test_long_licences_are_recognised(spark):
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("this system has no folder of licence texts")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [(folder / name).read_text() for name in names]
    filled_in = texts[0].replace("[yyyy] [name of copyright owner]", "2020 A. Person")
    unwrapped = [" ".join(text.split()) for text in texts[-2:]]
    expected = [*names.values(), "Apache-2.0", "MPL-2.0", "CC0-1.0", None]
    assert recognised(spark, [*texts, filled_in, *unwrapped, texts[0] + "\nAnd more."]) == expected
