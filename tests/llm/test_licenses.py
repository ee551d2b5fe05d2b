"""Tests for license scanning. All projects and copyright holders are fictional."""

import math
from collections import Counter

import pytest

from lowtide.llm import frames
from lowtide.llm.license_templates import LICENSE_TEMPLATES
from lowtide.llm.licenses import UNRECOGNIZED_LICENSE, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

COPYRIGHT_LINE = "Copyright (c) 2021 Example Works."
MIT = f"MIT License\n\n{COPYRIGHT_LINE}\n\n{LICENSE_TEMPLATES['MIT'][-1]}"
GPL_NOTICE = "Licensed under the GNU General Public License, version 3."


def format_license_header(notice: str) -> str:
    tokens = notice.split()
    lines = [
        " ".join([" *", *tokens[start : start + 11]])
        for start in range(0, len(tokens), 11)
    ]
    return "\n".join(
        [
            "/*",
            f" * {COPYRIGHT_LINE} All rights reserved.",
            " *",
            *lines,
            " */",
            "int x;",
        ]
    )


def run_license_scan(spark, files: list[tuple], **options) -> list:
    docs = documents(
        spark, [file[1] for file in files], path=[file[0] for file in files]
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs, "license", "origin", "declared"), **options
    )
    assert_native_plan(scanned_df)
    return collect_sorted_by_id(scanned_df)


def test_distinguishes_each_license_from_similar_licenses(spark):
    cases = [
        (name, text) for name, texts in LICENSE_TEMPLATES.items() for text in texts
    ]
    cases += [
        (name, format_license_header(texts[-1]))
        for name, texts in LICENSE_TEMPLATES.items()
    ]
    cases += [
        (name, f"// SPDX-License-Identifier: {name}\nint x;")
        for name in LICENSE_TEMPLATES
    ]
    cases += [
        ("BSD-3-Clause", LICENSE_TEMPLATES["BSD-3-Clause"][-1].replace(". ", ".\n\n")),
        ("MIT", f"{generate_text(1, 30_000)}\nReleased under the MIT License."),
        (
            None,
            "The driving licence of the baker expired, so the bread needs permission to travel.",
        ),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    rows = run_license_scan(
        spark, [(f"{i}.c", text) for i, (_, text) in enumerate(cases)]
    )
    assert [row.license for row in rows] == [name for name, _ in cases]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["licensed for use and use alone"], "B": ["licensed for sale"]}
    text = "licensed for use and use today"
    idf = {term: 1.0 for term in ("licensed", "for", "licensed for")} | {
        "today": 1 + math.log(2)
    }
    idf["use today"] = idf["today"]

    def compute_tf_idf(sentence: str) -> dict:
        tokens = sentence.split()
        term_counts = Counter([*tokens, *map(" ".join, zip(tokens, tokens[1:]))])
        return {
            term: (1 + math.log(count)) * idf.get(term, 1 + math.log(1.5))
            for term, count in term_counts.items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates["A"][0])
    dot_product = sum(
        text_vector[term] * template_vector.get(term, 0) for term in text_vector
    )
    cosine = (
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*template_vector.values())
    )
    (row,) = run_license_scan(spark, [("a.txt", text)], templates=templates)
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_files_inherit_license_from_nearest_directory(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    files = [
        ("app/LICENSE.md", MIT, "MIT", "license_file", "app/LICENSE.md"),
        ("app/main.c", "int x;", "MIT", "inherited", "app/LICENSE.md"),
        ("app/main.c", "int x;", "MIT", "inherited", "app/LICENSE.md"),
        ("app/main.c", GPL_NOTICE, "GPL-3.0", "header", "app/main.c"),
        ("./app//a/b/c/deep.c", None, "MIT", "inherited", "app/LICENSE.md"),
        (
            "app/vendor/COPYING",
            GPL_NOTICE,
            "GPL-3.0",
            "license_file",
            "app/vendor/COPYING",
        ),
        (
            "app/vendor/LICENSE",
            GPL_NOTICE,
            "GPL-3.0",
            "license_file",
            "app/vendor/LICENSE",
        ),
        ("app/vendor/lib/x.c", "", "GPL-3.0", "inherited", "app/vendor/COPYING"),
        ("app/vendored/license.py", "", "MIT", "inherited", "app/LICENSE.md"),
        (
            "app/odd/licence.txt",
            None,
            UNRECOGNIZED_LICENSE,
            "license_file",
            "app/odd/licence.txt",
        ),
        ("app/odd/x.c", "", UNRECOGNIZED_LICENSE, "inherited", "app/odd/licence.txt"),
        ("application/x.c", "", None, "none", None),
        ("", "", None, "none", None),
        (None, "", None, "none", None),
        (None, GPL_NOTICE, "GPL-3.0", "header", None),
    ]
    rows = run_license_scan(spark, files)
    assert [
        (row.path, row.text, row.license, row.license_origin, row.license_path)
        for row in rows
    ] == files
    assert {(row.directory, row.origin, row["odd.name"]) for row in rows} == {
        ("mine",) * 3
    }


def test_handles_root_license_and_empty_input(spark):
    rows = run_license_scan(
        spark, [("LICENSE", MIT), ("x.c", ""), ("/a/x.c", ""), (None, "")]
    )
    assert [row.license for row in rows] == ["MIT", "MIT", "MIT", None]
    assert run_license_scan(spark, []) == []
