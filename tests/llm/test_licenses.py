import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from rampwise.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, TEXTS
from rampwise.llm.licenses import UNKNOWN, match_templates, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table

FILES_SCHEMA = "doc_id long, path string, text string"
# The copyright holders and files below are synthetic test data.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Holder. All rights reserved."
ONE_LINE_LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    COPYRIGHT_NOTICE: ALL_RIGHTS_RESERVED,
    "The pilot had no license and no permission to land.": None,
}


def test_similarity_matches_reference_tfidf_cosine(spark):
    def count_terms(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def tfidf_vector(text):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        vector = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*vector.values())
                for term, weight in vector.items()
            }
        )

    texts = [*ONE_LINE_LICENSE_NOTICES, TEXTS["MIT"][:300]]
    vectors = [(name, tfidf_vector(text)) for name, text in TEMPLATES]
    matches = match_templates(
        table(spark, "passage long, text string", list(enumerate([*texts, "zzz"])))
    ).collect()
    assert len(matches) == len(texts)
    for passage_id, name, similarity in matches:
        query = tfidf_vector(texts[passage_id])
        best_match = max(
            (sum(query[term] * vector[term] for term in query), spdx)
            for spdx, vector in vectors
        )
        assert (pytest.approx(similarity), name) == best_match


def test_detects_notices_in_comments_and_at_end_of_long_texts(spark):
    def as_comment(text):
        return (
            textwrap.indent(
                f"{COPYRIGHT_NOTICE}\n\n{textwrap.fill(text, 60)}", "# ", lambda _: True
            )
            + "\n\nx = 1\n"
        )

    cases = [
        *(
            (f"{generate_text(line, 3000)}\n{line}\n{generate_text(name, 20)}", name)
            for line, name in ONE_LINE_LICENSE_NOTICES.items()
        ),
        *((as_comment(text), name) for name, text in TEXTS.items()),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (doc_id, f"{doc_id}/main.py", text) for doc_id, (text, _) in enumerate(cases)
    ]
    rows += [
        (None, f"{name}/COPYING.txt", f"{COPYRIGHT_NOTICE}\n\n{text}")
        for name, text in TEXTS.items()
    ]
    expected = [
        (f"{doc_id}/main.py", name, "header" if name else "none")
        for doc_id, (_, name) in enumerate(cases)
    ]
    expected += [(f"{name}/COPYING.txt", name, "license_file") for name in TEXTS]
    assert_same_rows(
        scan_licenses(table(spark, FILES_SCHEMA, rows)).select(
            "path", "license", "origin"
        ),
        expected,
    )


def detect_licenses(spark, texts, **options):
    files_df = table(
        spark,
        FILES_SCHEMA,
        [(doc_id, f"{doc_id}.txt", text) for doc_id, text in enumerate(texts)],
    )
    return [row.license for row in sorted(scan_licenses(files_df, **options).collect())]


def test_detects_bare_license_name(spark):
    names = [
        "CC BY-NC 4.0",
        "CC0 1.0 Universal",
        "Creative Commons Attribution 4.0 International",
    ]
    texts = [f"{name}\n\n{generate_text(name, 50)}" for name in names]
    assert detect_licenses(spark, texts) == ["CC-BY-NC-4.0", "CC0-1.0", "CC-BY-4.0"]


def test_single_word_license_name_requires_own_line_and_exact_case(spark):
    texts = ["# MIT\n\nx = 1", "Mit.", "KOMM!! MIT!! UNS!!"]
    assert detect_licenses(spark, texts) == ["MIT", None, None]


def test_detects_licenses_from_custom_templates(spark):
    # Synthetic license text.
    license_text = (
        "Frei für alle Zwecke. Nenne stets die Quelle. Teile Änderungen ebenso."
    )
    assert detect_licenses(
        spark,
        [license_text, "x = 1"],
        templates=[("Own", license_text)],
        min_similarity=0.9,
    ) == ["Own", None]


@pytest.mark.parametrize("min_similarity", [0.2, 0.5])
def test_detects_every_sentence_meeting_similarity_threshold(spark, min_similarity):
    tokenized = [re.findall(r"[^\W_]+", text) for _, text in TEMPLATES]
    texts = sorted(
        {
            " ".join(tokens[i : i + n])
            for tokens in tokenized
            for n in (1, 2, 5)
            for i in range(len(tokens))
        }
    )
    matches = match_templates(
        table(spark, "passage long, text string", list(enumerate(texts)))
    ).collect()
    expected = {
        passage_id: name
        for passage_id, name, similarity in matches
        if similarity >= min_similarity
    }
    assert detect_licenses(spark, texts, min_similarity=min_similarity) == list(
        map(expected.get, range(len(texts)))
    )


def test_prose_with_license_keywords_does_not_mask_notice(spark):
    body = " ".join(
        f"The following conditions hold for {generate_text(seed, 3)}"
        for seed in range(100)
    )
    assert detect_licenses(
        spark, [f"{text}\n\n{body}" for text in TEXTS.values()]
    ) == list(TEXTS)


def test_file_inherits_from_nearest_ancestor_license_file(spark):
    gpl_text = f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{generate_text('terms', 3000)}"
    cases = [
        ("LICENSE", TEXTS["MIT"], "MIT", "LICENSE"),
        ("top.txt", None, "MIT", "LICENSE"),
        ("a/license.md", gpl_text, "GPL-3.0", "a/license.md"),
        ("a/COPYRIGHT", "All rights reserved", ALL_RIGHTS_RESERVED, "a/COPYRIGHT"),
        *[("a/b/c/deep.txt", "", "GPL-3.0", "a/license.md")] * 2,
        ("./a//b/own.txt", "Licensed under CC BY 4.0", "CC-BY-4.0", "./a//b/own.txt"),
        ("/a//b/license.py", "x = 1", "GPL-3.0", "a/license.md"),
        ("ab/sibling.txt", "", "MIT", "LICENSE"),
        ("a/vendor/LICENSE", None, UNKNOWN, "a/vendor/LICENSE"),
        ("a/vendor/lib/code.c", "", UNKNOWN, "a/vendor/LICENSE"),
        (None, "text", None, None),
    ]
    files_df = table(spark, FILES_SCHEMA, [(1, path, text) for path, text, *_ in cases])
    result_df = scan_licenses(
        with_conflicting_columns(files_df, "license", "directory")
    ).select("path", "license", "license_path")
    assert_same_rows(result_df, [(path, *expected) for path, _, *expected in cases])


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).collect() == []
