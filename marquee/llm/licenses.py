"""Find licence texts and licence notices by the digest of a canonical form.

Two copies of a licence differ in case, punctuation, line wrapping, the
copyright line and spelling. ``canonical`` removes all of that, so a whole text
is compared with every known licence by one hash join. Only built-in column
functions are used.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.binding import let
from marquee.llm.storage import ROW_KEY, by_row, has_own_ids, numbered
from marquee.sources.tables import read_table

#: Licence names as notices give them ("Released under the MIT License."), by SPDX identifier.
NOTICE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License v2", "Apache-2.0", "Apache 2"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: Patterns over canonical lines, in which c and z are already s.
COPYRIGHT_LINE = r"^(sopyright.*(\d{4}|year).*|s\d{4}.*|allrightsreserved.*)$"
LIST_NUMBER = r"^\d{1,2}(?=\p{L})"
TITLE = r"^(?!lisensed)(?=.*(mit|expat|bsd|iss|slib|unlisense|apashe|gnu|mosilla)).{0,45}lisense.{0,14}$"
NOTICE_OPENING = r"^(this\w{0,20}?is|the\w{0,20}?are)?((lisensed|released|distributed|available|published|sovered)under(theterms(andsonditions)?of)?)?(the|an?(?=mit|bsd|gnu))?"


def canonical_lines(text: Column) -> Column:
    """The lines of a text as lower-case letters and digits only, with spellings folded.

    c and z count as s (licence/license, organisation/organization), our as or
    (favour/favor) and gement as gment (acknowledgement/acknowledgment).
    """
    letters = F.regexp_replace(F.replace(F.lower(text), F.lit(" "), F.lit("")), r"[^\p{L}\p{N}\n]+", "")
    for spelling, folded in (("c", "s"), ("z", "s"), ("our", "or"), ("gement", "gment")):
        letters = F.replace(letters, F.lit(spelling), F.lit(folded))
    return F.split(letters, "\n")


def text_digest(lines: Column) -> Column:
    """Digest of a whole text from its canonical lines, without its title, copyright lines, list numbers and line breaks."""
    kept = F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))
    kept = F.filter(kept, lambda line, place: (place > 0) | ~line.rlike(TITLE))
    return F.sha2(F.array_join(F.transform(kept, lambda line: F.regexp_replace(line, LIST_NUMBER, "")), ""), 256)


def notice_digest(line: Column) -> Column:
    """Digest of the licence name in a canonical notice line: no opening words, no "license" or "version", 2 for 2.0."""
    name = F.regexp_replace(F.regexp_replace(line, NOTICE_OPENING, ""), "lisense|version|international|v(?=\\d)", "")
    return F.sha2(F.regexp_replace(name, r"(?<=\D[1-9])0$", ""), 256)


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(kind, digest, license) of licence texts by identifier and of the names used in notices."""
    if texts is None:
        texts = {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # Older copies of a text give its web addresses with http.
    rows = [("text", license, form) for license, text in texts.items() for form in {text, text.replace("https://", "http://")}]
    rows += [("notice", license, name) for license, names in (NOTICE_NAMES if notices is None else notices).items() for name in names]
    lines = canonical_lines(F.col("text"))
    digest = F.when(F.col("kind") == "text", text_digest(lines)).otherwise(notice_digest(lines[0]))
    return spark.createDataFrame(rows, "kind string, license string, text string").select("kind", digest.alias("digest"), "license")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per document: doc_id, text_license (the whole text is this licence) and notice_licenses (named by a line of its own).

    ``known`` is a table like that of ``known_licenses``, the default. A null
    or empty text has no licence: null and an empty list. Rows that share a
    doc_id, or have none, are scanned one by one. An empty table gives no rows.
    """
    if not has_own_ids(docs):
        rows = numbered(docs.select("doc_id", "text"))
        names = rows.select(F.col(ROW_KEY).alias("key"), F.col("doc_id").alias("name"))
        found = scan_licenses(by_row(rows), known).withColumnRenamed("doc_id", "key")
        return found.join(names, "key").select(F.col("name").alias("doc_id"), "text_license", "notice_licenses")
    known = known_licenses(docs.sparkSession) if known is None else known

    def digests(lines: Column) -> Column:
        whole = F.array(F.struct(F.lit("text").alias("kind"), text_digest(lines).alias("digest")))
        return F.concat(whole, F.transform(lines, lambda line: F.struct(F.lit("notice").alias("kind"), notice_digest(line).alias("digest"))))

    found = docs.select(F.col("doc_id").alias("found_in"), F.inline(let(canonical_lines(F.col("text").cast("string")), digests)))
    found = found.join(known, ["kind", "digest"])
    found = found.groupBy("found_in").agg(
        F.min(F.when(F.col("kind") == "text", F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set(F.when(F.col("kind") == "notice", F.col("license")))).alias("notice_licenses"),
    )
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", "text_license", F.coalesce("notice_licenses", F.array().cast("array<string>")).alias("notice_licenses")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is or names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
