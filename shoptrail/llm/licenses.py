"""Detect licenses by the digest of their canonical text. Matching runs entirely in the JVM.

Canonicalization lowercases the text, strips punctuation, whitespace, list markers and copyright
lines, and normalizes spelling, much as in the SPDX matching guidelines. A document matches if its
entire text equals a known one. Whole paragraphs and lines are matched too, which detects notices
embedded in an article. Modified wording or a mere mention of a license does not match.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import id_and_text
from shoptrail.llm.joins import join_by_id

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps spelling variants to their canonical form. Applied after whitespace is stripped.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Precomputed ``license_digests`` of the published texts of long licenses: first in full, then
# without the "how to apply" appendix. These must be regenerated if canonicalization changes.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": (
        "c25c8425664d67d12d093c218833ba77ff50ea115ce3679293b6934b99556d15",
        "e89288ed745dd888f6bf44690d35589fd05286b9bbc1ae9c86e4b04c30e2e072",
    ),
    "CC0-1.0": ("a83267b03cb06d3ee8c8c3d1ae130169e4e84dd674f92a5b455b04eaf444821b",),
    "GFDL-1.3": ("2eb68d3aa5766687531e81d62cf23da9b0d5570c3ccad7ae77ef0453014de39a",),
    "GPL-2.0": (
        "fe176cafffa2c1ba9e2dfe55a80c3ab5773119771e337955384202efd7d4ebbf",
        "06143679bb24e36da35515f18e869f1cfafb4c0d516967c0018a0bc506af500f",
    ),
    "GPL-3.0": (
        "5c104515274bd2df6b72398f6c91068fa4f50b6b2f65d8f5a418c4872f10d7dc",
        "37d119492a85f073ce62aeaa683cdccd4b1e9f3ab9e6e4f0dbd85f7110c38de8",
    ),
    "LGPL-2.1": (
        "fd58a1b985a3221582f02cc210ab8762404c72903d1bd4150b0fce9d7f153132",
        "dd627a46666a800d1e9068037baf2f4d6c8dd28f161bc00b316426563d51136d",
    ),
    "LGPL-3.0": ("3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",),
    "MPL-2.0": ("b7ece7659c1de403fb19e9d54a59a8fa2acd1cfaa6da7920e226fe84c3a4cf3a",),
}

# A one-line notice consists of a subject, a verb, "under" and a license name.
NOTICE_SUBJECTS = (
    "work",
    "code",
    "content",
    "document",
    "file",
    "program",
    "project",
    "software",
)
NOTICE_VERBS = ("available", "distributed", "licensed", "published", "released")

# A copyright line has a copyright symbol, a year or a placeholder. The match ends early if a
# license notice follows on the same line.
_NOTICE_START = rf"(?:this \w+ is )?(?:{'|'.join(NOTICE_VERBS)}) under"
_COPYRIGHT_LINE = (
    r"(?:copyright\h*(?:\(c\)|©|\d|[<\[{])|©|\(c\)\h*\d{4})"
    rf".*?(?:(?={_NOTICE_START})|$(?:\s\W*all rights reserved\.?)?)"
)
_ITEM_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})"
_LIST_MARKER = rf"{_ITEM_NUMBER}[.)]\h"
_LINE_OPENING = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,40}}?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return (doc_id, licenses, is_license_text, canonical_sha256) for every document.

    ``catalog`` has columns (license, text) and replaces the built-in list. ``licenses`` holds the
    sorted matches, and ``is_license_text`` is true if the whole document is one of them. Null or
    empty text matches nothing. Null ids are treated like any other id, and duplicate rows produce
    a single result.
    """
    digests = (
        _builtin_digests(docs.sparkSession)
        if catalog is None
        else license_digests(catalog)
    )

    lines = F.col("lines")
    paragraphs = F.split(F.replace(lines, F.lit("\n\n"), F.lit(" ")), " ")
    multiline_parts = F.filter(
        paragraphs, lambda part: part.contains("\n") & (part != lines)
    )
    parts = F.concat(
        F.split(lines, "\n"), F.transform(multiline_parts, _remove_newlines)
    )
    texts = (
        id_and_text(docs)
        .select("doc_id", canonical_lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            "lines",
            F.sha2(_remove_newlines(lines), 256).alias("canonical_sha256"),
        )
        # A null part represents the entire text, whose digest is already computed.
        .select(
            "doc_id",
            "canonical_sha256",
            F.explode(F.array_append(parts, None)).alias("part"),
        )
        .withColumn("digest", F.coalesce(F.sha2("part", 256), "canonical_sha256"))
    )
    is_full_match = F.isnotnull("license") & (
        F.col("digest") == F.col("canonical_sha256")
    )
    return (
        join_by_id(texts.drop("part"), digests, "left", "digest")
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max(is_full_match).alias("is_license_text"),
        )
        .select("doc_id", "licenses", "is_license_text", "canonical_sha256")
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Map (license, text) to (license, digest), dropping null licenses and empty canonical text."""
    return (
        catalog.select(
            "license", _remove_newlines(canonical_lines(F.col("text"))).alias("text")
        )
        .where("license IS NOT NULL AND text != ''")
        .select("license", F.sha2("text", 256).alias("digest"))
        .distinct()
    )


def canonical_lines(text: Column) -> Column:
    """Canonicalize ``text``, preserving newlines."""
    text = F.regexp_replace(F.lower(text), _LINE_OPENING, "")
    # Strip markers like "(a)" everywhere, since whether they start a line depends on wrapping.
    text = F.regexp_replace(text, rf"\({_ITEM_NUMBER}\)", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}&\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return (license, text) by SPDX id: short licenses, standard headers and one-line notices."""
    names_by_id = dict(_license_names())
    rows = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for spdx_id, names in names_by_id.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [
            (spdx_id, notice) for name in names for notice in _generate_notices(name)
        ]
    for file in files(__package__).joinpath("license_texts").iterdir():
        spdx_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        titles = product(("", "The "), names_by_id[spdx_id], ("", f" ({spdx_id})"))
        rows += [(spdx_id, f"{''.join(title)}\n\n{text}") for title in ["", *titles]]
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=["license", "text"]))


def _builtin_digests(spark: SparkSession) -> DataFrame:
    rows = [
        {"license": spdx_id, "digest": digest}
        for spdx_id, digests in LONG_LICENSE_DIGESTS.items()
        for digest in digests
    ]
    precomputed_digests = spark.createDataFrame(pa.Table.from_pylist(rows))
    return license_digests(known_licenses(spark)).union(precomputed_digests)


def _license_names() -> Iterator[tuple[str, list[str]]]:
    """Yield each SPDX id with the common names of its license."""
    yield "MIT", ["MIT License"]
    yield "ISC", ["ISC License"]
    yield "Zlib", ["zlib License"]
    yield "Unlicense", ["Unlicense"]
    yield "0BSD", ["BSD Zero Clause License", "Zero-Clause BSD"]
    yield "CC0-1.0", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]
    for count in (2, 3):
        yield f"BSD-{count}-Clause", [
            f"BSD {count}-Clause License",
            f"{count}-Clause BSD License",
        ]
    for abbrev, full_name, versions in (
        ("Apache", "Apache License", ["2.0"]),
        ("MPL", "Mozilla Public License", ["2.0"]),
        ("GPL", "GNU General Public License", ["2.0", "3.0"]),
        ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
        ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ):
        for version in versions:
            version_forms = dict.fromkeys([version, version.removesuffix(".0")])
            variants = product(
                (abbrev, full_name), (" ", " v", ", version "), version_forms
            )
            yield f"{abbrev}-{version}", [
                *map("".join, variants),
                f"{abbrev} {version} License",
            ]
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "SA": "ShareAlike",
        "ND": "NoDerivatives",
    }
    for usage, derivatives, version in product(
        ("", "-NC"), ("", "-SA", "-ND"), ("3.0", "4.0")
    ):
        code = f"BY{usage}{derivatives}"
        full_name = (
            f"Creative Commons {'-'.join(map(terms.get, code.split('-')))} {version}"
        )
        scope = "International" if version == "4.0" else "Unported"
        yield f"CC-{code}-{version}", [
            f"CC {code} {version}",
            full_name,
            f"{full_name} {scope} License",
        ]


def _generate_notices(name: str) -> Iterator[str]:
    subjects = ["", *(f"This {subject} is " for subject in NOTICE_SUBJECTS)]
    for subject, verb, article in product(subjects, NOTICE_VERBS, ("", "the ", "a ")):
        yield f"{subject}{verb} under {article}{name}."


def _remove_newlines(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(""))
