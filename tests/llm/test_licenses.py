"""Tests for license detection and inheritance. All files and authors are synthetic."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest

from ledgermart.llm.license_templates import COMMON_TEMPLATES, Template
from ledgermart.llm.licenses import scan_licenses
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import count_rows, get_physical_plan

SCHEMA = "doc_id long, path string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def scan_files(spark, files: dict[str, str | None], **options) -> dict:
    files_df = spark.createDataFrame(
        [(doc_id, *file) for doc_id, file in enumerate(files.items())], SCHEMA
    )
    return {row.path: row for row in scan_licenses(files_df, **options).collect()}


def test_detects_notices_anywhere_in_text(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the terms of the GNU General Public License version 2": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Text available under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Released under the MIT Licence.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Copyright 2021 Example Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under the Example License.": None,
        "The driving licence office is closed on Mondays.": None,
    }
    results = scan_files(
        spark,
        {
            f"p/{i}.txt": f"{generate_text(i, 3000)}\n{notice}"
            for i, notice in enumerate(notices)
        },
    )
    assert [results[f"p/{i}.txt"].license for i in range(len(notices))] == list(
        notices.values()
    )


def test_distinguishes_similar_licenses_in_line_wrapped_headers(spark):
    license_texts = {
        template.license: template.text
        for template in COMMON_TEMPLATES
        if len(template.text) > 150
    }
    copyright_line = "# Copyright (c) 2020 Example Authors. All rights reserved.\n"
    files = {
        spdx: f"{copyright_line}{textwrap.indent(textwrap.fill(text, 72), '# ')}\nx = 1"
        for spdx, text in license_texts.items()
    }
    assert {path: row.license for path, row in scan_files(spark, files).items()} == {
        spdx: spdx for spdx in license_texts
    }


def test_inherits_from_nearest_license_file(spark):
    results = scan_files(
        spark,
        {
            "app/LICENSE": "MIT License",
            "app/src/deep/er/main.py": "print()",
            "app/src/license.py": "def check(): pass",
            "app/src/reserved.py": "# All rights reserved.",
            "app/src/own.py": "# SPDX-License-Identifier: MPL-2.0",
            "app/vendor/COPYING.txt": "GNU GENERAL PUBLIC LICENSE\nVersion 3",
            "app//vendor/./lib/a.c": None,
            "app/vendored/b.c": "",
            "app/secret/LICENSE.md": "Ask first.",
            "app/secret/c.c": "int c;",
            "other/d.c": "int d;",
        },
    )
    assert {
        path: (row.license, row.origin, row.license_path)
        for path, row in results.items()
    } == {
        "app/LICENSE": ("MIT", "license_file", "app/LICENSE"),
        "app/src/deep/er/main.py": ("MIT", "inherited", "app/LICENSE"),
        "app/src/license.py": ("MIT", "inherited", "app/LICENSE"),
        "app/src/reserved.py": ("MIT", "inherited", "app/LICENSE"),
        "app/src/own.py": ("MPL-2.0", "notice", "app/src/own.py"),
        "app/vendor/COPYING.txt": ("GPL-3.0", "license_file", "app/vendor/COPYING.txt"),
        "app//vendor/./lib/a.c": ("GPL-3.0", "inherited", "app/vendor/COPYING.txt"),
        "app/vendored/b.c": ("MIT", "inherited", "app/LICENSE"),
        "app/secret/LICENSE.md": (
            "NOASSERTION",
            "license_file",
            "app/secret/LICENSE.md",
        ),
        "app/secret/c.c": ("NOASSERTION", "inherited", "app/secret/LICENSE.md"),
        "other/d.c": (None, "none", None),
    }


def test_similarity_equals_tfidf_cosine_similarity(spark):
    templates = [
        Template("A", "license to copy and copy freely"),
        Template("B", "license to read only"),
    ]
    notice = "a license to copy freely"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter(words + list(map(" ".join, zip(words, words[1:]))))

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates for term in count_terms(template.text)
        )
        idf = {term: math.log(3 / count) for term, count in doc_freq.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates[0].text).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    result = scan_files(spark, {"f": notice}, templates=templates, min_similarity=0.1)[
        "f"
    ]
    assert (result.license, result.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "MIT License"),
        (2, None, None),
        (None, "LICENSE", "ISC License"),
        (3, "a", ""),
        (3, "a", ""),
    ]
    files_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = scan_licenses(files_df)
    assert count_rows(result_df, "doc_id", "license") == {
        (1, "MIT"): 1,
        (2, None): 1,
        (None, "ISC"): 1,
        (3, "ISC"): 2,
    }
    assert "Python" not in get_physical_plan(result_df)
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_multi_license_file_uses_first_section_and_lists_others(spark):
    license_texts = {template.license: template.text for template in COMMON_TEMPLATES}
    primary_text = license_texts["BSD-3-Clause"].replace(
        "the copyright holder", "the Example Project"
    )
    text = f"Copyright (c) 2020 Example\nAll rights reserved.\n\n{primary_text}\n\n-----\n\n{license_texts['GPL-3.0']}\n\n"
    text += f"Copyright 2019 Another\n\n{license_texts['MIT']}"
    rows = [
        (1, "p/LICENSE", text),
        (2, "p/src/a.c", "int a;"),
        (3, "q/COPYING", "CC0 1.0 Universal"),
        (4, "r/b", ""),
    ]
    result_df = scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")
    ).orderBy("doc_id")
    expected = [("BSD-3-Clause", ["GPL-3.0", "MIT"])] * 2 + [
        ("CC0-1.0", []),
        (None, []),
    ]
    assert [(row.license, row.others) for row in result_df.collect()] == expected


def test_detects_every_template_text_as_notice(spark):
    files = {
        f"p/{i}": f"{generate_text(i, 40)}\n{template.text}"
        for i, template in enumerate(COMMON_TEMPLATES)
    }
    results = scan_files(spark, files)
    expected = [(template.license, "notice", 1) for template in COMMON_TEMPLATES]
    assert [
        (results[path].license, results[path].origin, results[path].similarity)
        for path in files
    ] == expected


def test_matches_short_license_names_but_not_versions_or_imports(spark):
    cases = {
        "p/LICENSE": ("MIT", "MIT", "license_file"),
        "p/a.c": ("// Released under the GPL v3.", "GPL-3.0", "notice"),
        "p/b.yml": ('version: "3"', "MIT", "inherited"),
        "p/c.py": ("import zlib", "MIT", "inherited"),
        "p/d.py": ("# the new one\n# divide by 4", "MIT", "inherited"),
        "p/e.py": ("# GPL-2.0", "GPL-2.0", "notice"),
        "q/LICENSE": ("LGPL v2.1", "LGPL-2.1", "license_file"),
        "q/schools": ("MIT", "LGPL-2.1", "inherited"),
        "r/LICENSE": ("Ask first.\n\nVersion 3", "NOASSERTION", "license_file"),
    }
    results = scan_files(spark, {path: text for path, (text, *_) in cases.items()})
    assert [(results[path].license, results[path].origin) for path in cases] == [
        case[1:] for case in cases.values()
    ]


def test_custom_templates_match_without_license_keywords(spark):
    license_text = (
        "Take whatever pleases you. Should we meet someday, buy me a lemonade."
    )
    files = {
        "line": f"x = 1\n# {license_text}",
        "wrapped": textwrap.fill(license_text, 30),
        "name": "# Teaware",
        "no": "x = 1",
    }
    templates = [Template("Lemonade", license_text), Template("Tea", "Teaware")]
    results = scan_files(spark, files, templates=templates, min_similarity=0.7)
    assert [results[path].license for path in files] == [
        "Lemonade",
        "Lemonade",
        "Tea",
        None,
    ]
