"""License detection by the digest of the canonical text, using only built-in Spark functions."""

from collections.abc import Iterator
from itertools import chain, product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    create_map,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tillroll.llm.corpus import select_texts, deduplicate_by_doc_id
from tillroll.operators.joins import join_dimension
from tillroll.session import create_small_dataframe
from tillroll.sources.scratch import materialize

MAX_BROADCAST_CATALOG_BYTES = 16 << 20

# Variant spellings of words and phrases in license texts, mapped to their canonical forms.
SPELLINGS = {
    "&": "and",
    "©": "c",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "sub license": "sublicense",
}

# License name aliases used in titles and notices, keyed by SPDX identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD License", "2-Clause BSD License"],
    "BSD-3-Clause": ["New BSD License", "3-Clause BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": [],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "Zlib": [],
}
NOTICE_SUBJECTS = ["work", "file", "code", "project", "software", "document"]
NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Digests of the long licenses as shipped by Debian. Where a license has two, the second covers its
# terms without the appendix on how to apply them.
LONG_TEXT_DIGESTS = {
    "6074c3536c43b739207170b87d1681477d0f07374ed3d862ba461334cce848e3": "Apache-2.0",
    "f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe": "Apache-2.0",
    "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702": "Artistic-1.0-Perl",
    "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f": "CC0-1.0",
    "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60": "GFDL-1.2",
    "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826": "GFDL-1.3",
    "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224": "GPL-1.0",
    "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc": "GPL-1.0",
    "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821": "GPL-2.0",
    "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34": "GPL-2.0",
    "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a": "GPL-3.0",
    "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636": "GPL-3.0",
    "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908": "LGPL-2.0",
    "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260": "LGPL-2.0",
    "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891": "LGPL-2.1",
    "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4": "LGPL-2.1",
    "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be": "LGPL-3.0",
    "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6": "MPL-1.1",
    "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d": "MPL-2.0",
}

# Matches a copyright statement on a canonicalized line, where (c) and the copyright sign are "c".
_COPYRIGHT_LINE_PATTERN = (
    r"^(copyright (c\b|\d{4})|c (copyright )?\d{4}|all rights reserved$)"
)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect licenses, returning ``(doc_id, digest, text_license, licenses)`` for every document.

    ``digest`` is the SHA-256 of the full text, normalized for case, punctuation, whitespace and
    spelling and with copyright lines removed. ``text_license`` is the license with that digest, if
    any. ``licenses`` lists that license and any whose text or notice matches an entire line.
    ``catalog`` has columns ``(license, text)`` and defaults to ``known_licenses`` plus
    ``LONG_TEXT_DIGESTS``. If one text has several names, ``text_license`` is the first in sort order.

    A text that is null or has no words gets the digest of the empty string and no license. Rows are
    deduplicated with ``deduplicate_by_doc_id``. Extra columns are ignored, and an empty input
    returns no rows.
    """
    known_digests = (
        _built_in_digests(docs.sparkSession)
        if catalog is None
        else _catalog_digests(catalog)
    )
    lines = select_texts(deduplicate_by_doc_id(docs)).select(
        "doc_id", _canonical_lines(col("text")).alias("lines")
    )
    digests = transform(
        concat(array(_strip_copyright_lines(col("lines"))), "lines"), _digest
    )
    matches = join_dimension(
        lines.select("doc_id", posexplode(digests).alias("unit", "digest")),
        materialize(known_digests.distinct()),
        "digest",
        "left",
        spread_by="doc_id",
        broadcast_up_to=MAX_BROADCAST_CATALOG_BYTES,
    )
    is_full_text = col("unit") == 0
    return (
        matches.filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            F.min(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, text)`` for the bundled short licenses and one-line notices for ``NAMES``."""
    return create_small_dataframe(
        spark, [*_full_texts(), *_notices()], "license string, text string"
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from files named ``IDENTIFIER.txt``, as published in the SPDX license list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(identifier.alias("license"), col("value").alias("text"))


def _built_in_digests(spark: SparkSession) -> DataFrame:
    long_text_digests = create_small_dataframe(
        spark, [*LONG_TEXT_DIGESTS.items()], "digest string, license string"
    )
    return _catalog_digests(known_licenses(spark)).union(long_text_digests)


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    entries = catalog.select("license", _canonical_lines(col("text")).alias("lines"))
    # Don't strip single-line entries: they are notices, which may themselves be copyright statements.
    canonical_text = when(size("lines") == 1, get("lines", 0)).otherwise(
        _strip_copyright_lines(col("lines"))
    )
    return entries.filter(canonical_text != "").select(
        _digest(canonical_text).alias("digest"), "license"
    )


def _name_variants(identifier: str) -> list[str]:
    names = [identifier, f"{identifier} License", *NAMES[identifier]]
    return [*names, *(f"the {name}" for name in names)]


def _full_texts() -> Iterator[tuple[str, str]]:
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        for title in ["", *_name_variants(path.stem)]:
            yield path.stem, f"{title}\n{text}"


def _notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved"
    subjects = ["", *(f"This {subject} is" for subject in NOTICE_SUBJECTS)]
    for identifier in NAMES:
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for subject, verb, name in product(
            subjects, NOTICE_VERBS, _name_variants(identifier)
        ):
            yield identifier, f"{subject} {verb} under {name}"


def _canonical_lines(text: Column) -> Column:
    """Return lines of lowercase, single-spaced words in canonical spelling, dropping empty lines."""
    spellings = create_map(*map(lit, chain.from_iterable(SPELLINGS.items())))

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*SPELLINGS), spellings[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        words = regexp_extract_all(line, lit(r"[\p{L}\p{N}]+|[&©]"), 0)
        return array_join(transform(words, normalize_spelling), " ")

    return array_remove(transform(split(lower(text), "\n"), normalize_line), "")


def _strip_copyright_lines(lines: Column) -> Column:
    return array_join(
        F.filter(lines, lambda line: ~line.rlike(_COPYRIGHT_LINE_PATTERN)), " "
    )


def _digest(canonical: Column) -> Column:
    """Normalize phrases and return the SHA-256. Phrases go last because they can span line breaks."""
    for phrase, replacement in PHRASES.items():
        canonical = replace(canonical, lit(phrase), lit(replacement))
    return sha2(canonical, 256)
