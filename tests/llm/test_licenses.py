import math
import random
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import split

from barloom.llm.license_templates import STANDARD_TEMPLATES
from barloom.llm.licenses import TemplateIndex, match_licenses, scan_licenses
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)

# The files and their copyright lines are synthetic test data.
FILE_SCHEMA = "path string, text string"
LICENSE_TEXTS = dict(reversed(STANDARD_TEMPLATES))
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def make_license_header(text: str) -> str:
    return "".join(
        f"# {line}\n"
        for line in f"Copyright 2020 Nobody\nAll rights reserved.\n\n{text}".splitlines()
    )


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = [(f"L{n}", generate_text(n, 12, kinds=60)) for n in range(8)]
    doc_frequencies = Counter(
        term for _, text in templates for term in set(text.split())
    )

    def compute_tfidf(text: str) -> dict:
        counts = Counter(text.split())
        weights = {
            t: (1 + math.log(n)) * (math.log(9 / (1 + doc_frequencies[t])) + 1)
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng, rows, expected = random.Random(3), [], []
    for n in range(200):
        line = (
            " ".join(rng.sample(templates[n % 8][1].split(), rng.randint(2, 12)))
            + " "
            + generate_text(n, n % 5)
        )
        rows.append((f"{n:03}", f"unrelated\n{line}\n"))
        similarities = [
            (
                sum(
                    weight * compute_tfidf(text).get(term, 0)
                    for term, weight in compute_tfidf(line).items()
                ),
                name,
            )
            for name, text in templates
            if 2 * len(compute_tfidf(text).keys() & compute_tfidf(line).keys())
            > len(compute_tfidf(text))
        ]
        similarity, name = max(similarities, default=(0, None))
        expected += (
            [(f"{n:03}", name, pytest.approx(similarity))] if similarity >= 0.7 else []
        )
    assert 40 < len(expected) < 160
    assert (
        to_sorted_tuples(
            match_licenses(make_dataframe(spark, rows, FILE_SCHEMA), templates, 0.7)
        )
        == expected
    )


def test_candidate_filter_rejects_lines_of_common_words(spark):
    lines_df = make_dataframe(
        spark,
        [("this is by the",), ("komm mit",), ("cc by 4.0",), ("mit license",)],
        "line string",
    )
    candidates_df = lines_df.where(
        TemplateIndex(STANDARD_TEMPLATES).may_match(split("line", " "), 0.8)
    )
    assert to_sorted_tuples(candidates_df) == [("cc by 4.0",), ("mit license",)]


def test_identifies_headers_and_notices_at_any_position(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This code is released under the MIT license": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "Some tale ends. Released under the ISC License. And then another tale begins": "ISC",
        "ALL RIGHTS RESERVED": "LicenseRef-All-Rights-Reserved",
    }
    rows = [
        (name, f"import x\n{make_license_header(text)}\nx.run()")
        for name, text in LICENSE_TEXTS.items()
    ]
    rows += [(notice, f"{generate_text(1, 50_000)}\n{notice}") for notice in notices]
    rows += [
        ("talk", "She lost her driving license under the bridge. Komm! Mit! The MIT.")
    ]
    rows += [("comments", "# a remark\n" * 50_000)]
    rows += [(f"odd{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    actual = dict(
        to_sorted_tuples(
            match_licenses(make_dataframe(spark, rows, FILE_SCHEMA)), "path", "license"
        )
    )
    assert actual == {name: name for name in LICENSE_TEXTS} | notices


def test_matches_headers_without_line_comment_prefixes(spark):
    layouts = {
        "plain": "{before}\n\n{header}\n\n{after}",
        "unspaced": "{before}\n{header}\n{after}",
        "docstring": '"""{header}"""\nimport x\n{after}',
        "markup": "<p>{before}</p><!-- {header} --><p>{after}</p>",
        "block": "/*\n{header}\n*/\nint x;\n{after}",
    }
    rows, expected = [], {}
    for (name, text), (style, layout), separator in product(
        LICENSE_TEXTS.items(), layouts.items(), ("\n", "\n\n")
    ):
        if "\n" in text:
            path = f"{name}/{style}{len(separator)}"
            header = f"Copyright 2020 Nobody. All rights reserved.\n{text}"
            context = {
                "before": generate_text(1, 7 * len(rows)),
                "after": generate_text(2, 900),
            }
            rows.append(
                (path, layout.format(header=header.replace("\n", separator), **context))
            )
            expected[path] = name
    assert len(rows) >= 110
    assert (
        dict(
            to_sorted_tuples(
                match_licenses(make_dataframe(spark, rows, FILE_SCHEMA)),
                "path",
                "license",
            )
        )
        == expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the system's copies of the long licences",
)
def test_identifies_long_licenses_with_and_without_appendix(spark):
    spdx_ids = {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {name: name for name in ("LGPL-2.1", "Apache-2.0", "MPL-2.0")} | {
        "GFDL-1.3": "NOASSERTION"
    }
    rows, expected = [], {}
    for filename, spdx_id in spdx_ids.items():
        full_text = (SYSTEM_LICENSES_DIR / filename).read_text()
        for directory, text in (
            (f"whole/{filename}", full_text),
            (f"terms/{filename}", full_text.partition("END OF TERMS")[0]),
        ):
            rows += [(f"{directory}/COPYING", text), (f"{directory}/src/f.c", "int x;")]
            expected |= {path: spdx_id for path, _ in rows[-2:]}
    assert (
        dict(
            to_sorted_tuples(
                scan_licenses(make_dataframe(spark, rows, FILE_SCHEMA)),
                "path",
                "license",
            )
        )
        == expected
    )


def test_files_inherit_license_from_nearest_ancestor_directory(spark):
    rows = [
        ("a/LICENSE", LICENSE_TEXTS["MIT"], "MIT", "a/LICENSE"),
        ("a/x/y/deep.py", "code", "MIT", "a/LICENSE"),
        ("a/x/y/deep.py", "code", "MIT", "a/LICENSE"),
        ("a/license_check.py", None, "MIT", "a/LICENSE"),
        (
            "a/own.py",
            make_license_header(LICENSE_TEXTS["GPL-3.0"]),
            "GPL-3.0",
            "a/own.py",
        ),
        ("a/lib/COPYING.txt", LICENSE_TEXTS["ISC"], "ISC", "a/lib/COPYING.txt"),
        ("a/lib/LICENSE", "", "NOASSERTION", "a/lib/LICENSE"),
        ("a/lib/z/f.c", "", "ISC", "a/lib/COPYING.txt"),
        ("a/library/f.c", "", "MIT", "a/LICENSE"),
        ("a/closed/licence.md", "Ask us first.", "NOASSERTION", "a/closed/licence.md"),
        ("a/closed/f.c", "", "NOASSERTION", "a/closed/licence.md"),
        ("/LICENSE", LICENSE_TEXTS["MPL-2.0"], "MPL-2.0", "/LICENSE"),
        ("/é//f", "", "MPL-2.0", "/LICENSE"),
        ("b/f.c", "", None, None),
        ("", "", None, None),
        (None, "", None, None),
    ]
    files_df = add_conflicting_columns(
        make_dataframe(spark, [row[:2] for row in rows], FILE_SCHEMA),
        "license",
        "directory",
        "own",
    )
    scanned_df = scan_licenses(files_df)
    assert scanned_df.columns == [
        *files_df.columns,
        "similarity",
        "license_path",
        "inherited",
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )
    actual = to_sorted_tuples(
        scanned_df, "path", "license", "license_path", "inherited", "own"
    )
    assert Counter(actual) == Counter(
        (path, name, license_path, license_path and license_path != path, "extra")
        for path, _, name, license_path in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, [], FILE_SCHEMA)).isEmpty()
