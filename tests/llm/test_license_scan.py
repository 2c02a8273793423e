import math
import random
import re
import textwrap
from collections import Counter

import pytest

from reelmill.llm import license_scan
from reelmill.llm.license_scan import scan_licenses
from reelmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelmill.sources.workspace import create_local_df
from tests.comparison import rows
from tests.llm.corpora import make_text, with_conflicting_columns

FULL_TEXT = dict(reversed(TEMPLATES))


def run_license_scan(spark, files, **options):
    files_df = create_local_df(
        spark,
        [(i, *file) for i, file in enumerate(files)],
        "doc_id bigint, path string, text string",
    )
    return scan_licenses(with_conflicting_columns(files_df.repartition(3)), **options)


def format_as_comment(text):
    return textwrap.indent(textwrap.fill(text, 72), "# ")


def test_files_use_declared_license_or_inherit_from_nearest_ancestor(large_spark):
    # Copyright holders, paths and code are synthetic test data.
    copyright_notice = "Copyright (c) 2020 Example Widgets. All rights reserved."
    code = "\n\ndef f():\n    return 1\n"
    cases = [
        (
            "a/LICENSE",
            f"MIT License\n\n{copyright_notice}\n\n{FULL_TEXT['MIT']}",
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        ("a/src/deep/x.py", code, "MIT", "inherited", "a/LICENSE"),
        ("a/src/deep/x.py", code, "MIT", "inherited", "a/LICENSE"),
        ("/a//./empty.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/own.py",
            format_as_comment(FULL_TEXT["Apache-2.0"]) + code,
            "Apache-2.0",
            "header",
            "a/own.py",
        ),
        (
            "a/v2.py",
            format_as_comment(FULL_TEXT["GPL-2.0"]) + code,
            "GPL-2.0",
            "header",
            "a/v2.py",
        ),
        (
            "a/v3.py",
            format_as_comment(FULL_TEXT["LGPL-3.0"]) + code,
            "LGPL-3.0",
            "header",
            "a/v3.py",
        ),
        (
            "a/v/Copying.txt",
            FULL_TEXT["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
            "a/v/Copying.txt",
        ),
        ("a/v/lib/y.c", "", "BSD-3-Clause", "inherited", "a/v/Copying.txt"),
        ("a/odd/LICENSE", "Ask us first.", "NOASSERTION", "inherited", "a/odd/LICENSE"),
        ("a/odd/z.c", code, "NOASSERTION", "inherited", "a/odd/LICENSE"),
        ("ab/x.py", code, None, None, None),
        (
            "ab/license_plates.py",
            "He lost his driving license in the storm.",
            None,
            None,
            None,
        ),
        (
            "b/long.txt",
            make_text(1, 100_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "b/long.txt",
        ),
        (
            "b/both.txt",
            "All rights reserved.\nThis is released under the MIT License.",
            "MIT",
            "header",
            "b/both.txt",
        ),
        (
            "b/tag.c",
            "// SPDX-License-Identifier: MPL-2.0" + code,
            "MPL-2.0",
            "header",
            "b/tag.c",
        ),
        (None, copyright_notice, ALL_RIGHTS_RESERVED, "header", None),
        (None, None, None, None, None),
        ("", "", None, None, None),
    ]
    actual = rows(
        run_license_scan(large_spark, [case[:2] for case in cases]).drop("similarity")
    )
    assert [row[1:] for row in actual] == [
        (path, *expected) for path, _, *expected in cases
    ]


def test_similarity_is_tf_idf_cosine_and_root_license_is_inherited(spark):
    templates = [
        ("A", "license to copy and copy again"),
        ("B", "license to sell 2.0"),
        ("B", "sell it"),
    ]
    text = "A license to copy, copy and sell"

    def count_terms(passage):
        words = re.findall(r"[a-z]+|[0-9.]+", passage.lower())
        return Counter(
            words + [f"{first} {second}" for first, second in zip(words, words[1:])]
        )

    def compute_tf_idf(passage):
        doc_freq = {
            term: len({name for name, body in templates if term in count_terms(body)})
            for term in count_terms(passage)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(2 / (doc_freq[t] or 2)))
            for t, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    result_df = run_license_scan(
        spark, [("LICENSE", text), ("x/y", None)], templates=templates
    ).select("license", "similarity")
    assert rows(result_df) == 2 * [("A", pytest.approx(cosine))]


def test_every_template_is_detected_as_a_header(spark):
    # The code and prose around the notices are synthetic test data.
    layouts = [
        lambda text: f"{text}\n\nimport widgets\n",
        lambda text: f"{format_as_comment(text)}\nimport widgets\n".replace(
            "\n", "\r\n"
        ),
        lambda text: "/*\n" + "\n\n".join(textwrap.wrap(text, 60)) + "\n*/\nint count;",
        lambda text: "\n".join(
            [
                "Otters swim.",
                *textwrap.wrap(text, 24, break_long_words=False),
                "Herons wait.",
            ]
        ),
    ]
    result_df = run_license_scan(
        spark, [("x.py", layout(text)) for _, text in TEMPLATES for layout in layouts]
    )
    expected = [
        (name, "header", pytest.approx(1)) for name, _ in TEMPLATES for _ in layouts
    ]
    assert [row[2:5] for row in rows(result_df)] == expected


def test_hyphenated_and_wrapped_notices_override_inherited_license(spark):
    gnu_notice = (
        "# This program is free software: you can redistribute it and/or\n"
        "# modify it under the terms of the GNU {}General Public\n"
        "# License as published by the Free Software Foundation, either\n"
        "# version 3 of the License, or (at your option) any later version.\n"
    )
    notices = {
        "CC-BY-NC-4.0": "Released under CC-BY-NC 4.0.",
        "GPL-3.0": gnu_notice.format(""),
        "LGPL-3.0": gnu_notice.format("Lesser "),
        "AGPL-3.0": gnu_notice.format("Affero "),
    }
    result_df = run_license_scan(
        spark,
        [("LICENSE", FULL_TEXT["MIT"]), *(("x.py", text) for text in notices.values())],
    )
    assert [row[2] for row in rows(result_df)] == ["MIT", *notices]


def test_custom_templates_match_without_license_keywords(spark):
    result_df = run_license_scan(
        spark,
        [("x.py", "# Do as you please.")],
        templates=[("A", "do as you please"), ("B", "hands off")],
    )
    assert rows(result_df.select("license", "origin")) == [("A", "header")]


def test_single_word_does_not_match_longer_template(spark):
    result_df = run_license_scan(
        spark,
        [
            ("a.txt", "Kommst du\nmit?"),
            ("b.txt", "Mit und."),
            ("c.txt", "License: MIT"),
        ],
    )
    assert [row[2] for row in rows(result_df)] == [None, None, "MIT"]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6, 1.0])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, min_similarity):
    rng, files = random.Random(2), []
    for _, text in 5 * TEMPLATES:
        keep_fraction = rng.random()
        files.append(
            (
                "x.py",
                " ".join(word for word in text.split() if rng.random() < keep_fraction),
            )
        )
        files.append(
            (
                "x.py",
                " ".join(
                    word for word in text.split() if len(word) < 12 * keep_fraction
                ),
            )
        )
    prefiltered = rows(run_license_scan(spark, files, min_similarity=min_similarity))
    original_candidates = license_scan._candidates
    monkeypatch.setattr(
        license_scan,
        "_candidates",
        lambda *args: original_candidates(*args[:-1], min_similarity=0),
    )
    assert prefiltered == rows(
        run_license_scan(spark, files, min_similarity=min_similarity)
    )
    assert {row[3] for row in prefiltered} == {"header", None}


def test_empty_input_returns_no_rows(spark):
    assert rows(run_license_scan(spark, [])) == []
