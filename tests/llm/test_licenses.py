"""Tests for license scanning. All files and copyright holders are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from histmart.llm import licenses
from histmart.llm.license_templates import PROPRIETARY, TEMPLATES
from histmart.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_key, prose

SCHEMA = "path string, text string"
COPYRIGHT_HEADER = "Copyright (c) 2031 Example Widgets\nAll rights reserved.\n\n"


def make_license_text(license_id: str, comment_prefix: str = "") -> str:
    lines = (COPYRIGHT_HEADER + TEMPLATES[license_id][-1]).split("\n")
    return "".join(f"{comment_prefix}{line}\n" for line in lines)


def test_distinguishes_similar_licenses(spark):
    files = {}
    for license_id in set(TEMPLATES) - {PROPRIETARY}:
        files[f"{license_id}/LICENSE"] = make_license_text(license_id)
        files[f"{license_id}/header.py"] = (
            make_license_text(license_id, "# ") + "\nprint('hello')"
        )
        files[f"{license_id}/tagged.c"] = (
            f"/* SPDX-License-Identifier: {license_id} */\nint x;"
        )
    result_df = scan_licenses(spark.createDataFrame(list(files.items()), SCHEMA))
    expected = {path: (path.split("/")[0], False) for path in files}
    assert collect_by_key(result_df, "license", "inherited", key="path") == expected


def test_identifies_long_license_by_title_despite_other_mentions(spark):
    titles = {
        "Apache-2.0": "\n   Apache License\n  Version 2.0, January 2004",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
        "GPL-2.0": "  GNU GENERAL PUBLIC LICENSE\r\n   Version 2, June 1991",
        "GPL-3.0": "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
        "LGPL-2.1": "  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999",
    }
    body = f"\n\n{prose(0, 300)}\nunder version 3 of the GNU Affero General Public License\n"
    files = [
        (f"{license_id}/COPYING", title + body) for license_id, title in titles.items()
    ]
    actual = collect_by_key(
        scan_licenses(spark.createDataFrame(files, SCHEMA)), "license", key="path"
    )
    assert actual == {f"{license_id}/COPYING": license_id for license_id in titles}


def test_detects_notices_anywhere_and_ignores_incidental_mentions(spark):
    cases = {
        prose(0, 30_000) + "\nThis work is licensed under the MIT licence.": "MIT",
        "Text.\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "# note\n" * 20_000 + "All rights reserved.": PROPRIETARY,
        "The visitor showed a license and asked for permission to park under the bridge.": None,
    }
    files_df = spark.createDataFrame(
        [(str(i), text) for i, text in enumerate(cases)], SCHEMA
    )
    actual = collect_by_key(scan_licenses(files_df), "license", key="path")
    assert actual == {str(i): license_id for i, license_id in enumerate(cases.values())}


def test_files_inherit_from_nearest_licensed_directory(spark, as_if_large):
    license_files = {
        "LICENSE": make_license_text("ISC"),
        "app/LICENSE.md": make_license_text("MIT"),
        "app/vendor/COPYING": make_license_text("GPL-3.0"),
        "app/blank/LICENSE": "To be decided.",
        "app/own.py": make_license_text("Apache-2.0", "# "),
        "app/tool/license.py": make_license_text("MPL-2.0", "# "),
        "dual/LICENSE-MIT": TEMPLATES["MIT"][-1],
        "dual/LICENSE-APACHE": TEMPLATES["Apache-2.0"][-1],
    }
    inherited_paths = {
        "top.txt": "LICENSE",
        "application/a.txt": "LICENSE",
        "./app//a.txt": "app/LICENSE.md",
        "app/blank/a.txt": "app/LICENSE.md",
        "app/tool/a.txt": "app/LICENSE.md",
        "dual/a.txt": "dual/LICENSE-APACHE",
        None: None,
        **{f"app/vendor/x/y/{i}.txt": "app/vendor/COPYING" for i in range(200)},
    }
    files_df = spark.createDataFrame(
        [*license_files.items(), *((path, None) for path in inherited_paths)], SCHEMA
    )
    actual = collect_by_key(scan_licenses(files_df), "license_path", key="path")
    declared_paths = {path: path for path in license_files}
    assert actual == declared_paths | inherited_paths | {
        "app/blank/LICENSE": "app/LICENSE.md"
    }


def test_score_is_tfidf_cosine_similarity(spark):
    templates = {"A": ["license to share share alike"], "B": ["license to sell"]}
    text = "license to share and share and share"

    def compute_tfidf(document: str) -> dict[str, float]:
        weights = {}
        for term, count in Counter(document.split()).items():
            doc_freq = max(
                1, sum(term in variants[0].split() for variants in templates.values())
            )
            weights[term] = (1 + math.log(count)) * (1 + math.log(3 / (1 + doc_freq)))
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * compute_tfidf(text).get(term, 0)
        for term, w in compute_tfidf(templates["A"][0]).items()
    )
    row = scan_licenses(
        spark.createDataFrame([("a", text)], SCHEMA), templates, 0.1
    ).first()
    assert (row.license, row.score) == ("A", pytest.approx(cosine, abs=1e-6))


def test_bare_license_name_overrides_inherited_license(spark):
    license_name = "Creative Commons Attribution-NonCommercial 4.0 International"
    cases = [
        ("LICENSE", make_license_text("MIT"), ("MIT", False)),
        ("header.py", "# CC BY-NC 4.0\nprint('hello')", ("CC-BY-NC-4.0", False)),
        (
            "line.txt",
            f"{prose(0, 50)}\nAvailable under CC BY-SA 4.0",
            ("CC-BY-SA-4.0", False),
        ),
        ("data/LICENSE", license_name, ("CC-BY-NC-4.0", False)),
        ("data/a.txt", prose(1, 50), ("CC-BY-NC-4.0", True)),
    ]
    result_df = scan_licenses(
        spark.createDataFrame([case[:2] for case in cases], SCHEMA)
    )
    expected = {path: result for path, _, result in cases}
    assert collect_by_key(result_df, "license", "inherited", key="path") == expected


def test_ordinary_words_do_not_match_license_abbreviations(spark):
    cases = {"Mit.": None, "By nd.": None, "MIT": "MIT", "license: mit": "MIT"}
    cases["cc-by-nc"] = "CC-BY-NC-4.0"
    files = [(line, f"{prose(0, 50)}\n{line}") for line in cases] + [
        ("a/LICENSE", "mit")
    ]
    actual = collect_by_key(
        scan_licenses(spark.createDataFrame(files, SCHEMA)), "license", key="path"
    )
    assert actual == cases | {"a/LICENSE": "MIT"}


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_pruned_scan_matches_exhaustive_scoring(spark, monkeypatch, threshold):
    # Synthetic data: templates padded with repeats of their own words and unrelated words.
    rng, texts = random.Random(0), []
    for text in (text for variants in TEMPLATES.values() for text in variants):
        words = text.split()
        for noise_size in (0, len(words) // 2, len(words), 3 * len(words)):
            noise = rng.choices(
                words + prose(noise_size, 2 * len(words)).split(), k=noise_size
            )
            texts.append(" ".join(words + noise))
    files_df = spark.createDataFrame(
        [(str(i), text) for i, text in enumerate(texts)], SCHEMA
    )

    def run_scan() -> dict:
        return collect_by_key(
            scan_licenses(files_df, threshold=threshold), "license", "score", key="path"
        )

    pruned_result = run_scan()
    monkeypatch.setattr(licenses, "_within_reach", lambda *_: F.isnotnull)
    assert pruned_result == run_scan()


def test_matches_multiline_notice_in_full_at_any_position(spark):
    body, files = prose(0, 2_000), {}
    for license_id in ("MIT", "ISC", "GPL-2.0", "BSD-2-Clause", "BSD-3-Clause"):
        notice = make_license_text(license_id)
        layouts = {
            "plain.txt": f"{notice}\n{body}",
            "windows.txt": f"{body}\n\n{notice}\n{body}".replace("\n", "\r\n"),
            "clauses.txt": notice.replace(". ", ".\n\n") + f"\n{body}",
            "block.c": f"{body}\n/*\n{make_license_text(license_id, ' * ')} */\n{body}",
            "lines.sh": f"ls /*\n{body}\n{make_license_text(license_id, '# ')}{body}",
            "described.py": "# "
            + " ".join(body.split())
            + f"\n#\n{make_license_text(license_id, '# ')}\n{body}",
        }
        files |= {
            f"{license_id}/{filename}": text for filename, text in layouts.items()
        }
    result_df = scan_licenses(spark.createDataFrame(list(files.items()), SCHEMA))
    assert collect_by_key(result_df, "license", key="path") == {
        path: path.split("/")[0] for path in files
    }


def test_detects_header_after_prologue_or_byte_order_mark(spark):
    notice = make_license_text("ISC")
    headers = {
        "a.php": f"<?php\n/* {notice} */",
        "a.xml": f'\ufeff<?xml version="1.0"?>\n<!-- {notice} -->',
        "a.html": f"<!DOCTYPE html>\n<!-- {notice} -->",
        "a.py": "\ufeff" + make_license_text("ISC", "# "),
    }
    body = f"\n{prose(0, 200)}\nReleased under the MIT License."
    files_df = spark.createDataFrame(
        [(path, header + body) for path, header in headers.items()], SCHEMA
    )
    assert collect_by_key(
        scan_licenses(files_df), "license", key="path"
    ) == dict.fromkeys(headers, "ISC")
