"""Licence scan: whole texts looked up by the digest of their canonical form.

Two texts have the same canonical form if they differ only in case,
punctuation, white space, copyright lines or equivalent spellings. Known
licences and notices are digested the same way, so a scan is one hash join.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.sources.tables import read_table

#: Known texts up to this many are broadcast; a larger table is joined by shuffling.
BROADCAST_KNOWN = 100_000

#: A line that names a copyright's year or holder. Licences speak of copyright notices, holders and clauses (c) too, and any line may start there.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}(©]*(?:©|\([cC]\)[^\n]*\b(?:19|20)\d\d\b|(?i:copyright)(?:[ \t:]*(?:\([cC]\)|©|[\d\[<{])"
    r"|(?! (?i:treaty))\b[^\n]*\b(?:19|20)\d\d\b"
    r"|:? (?:by )?(?!(?i:holders?|owners?|notices?|licen[sc]es?|laws?|acts?|treaty|and|or)\b)\p{Lu}))[^\n]*$")

#: Spellings that make no difference, wherever they stand in canonical text.
EQUIVALENT = {
    "licence": "license", "authoris": "authoriz", "organisation": "organization", "recognis": "recogniz", "favour": "favor",
    "honour": "honor", "whilst": "while", "wilful": "willful", "fulfill": "fulfil", "noncommercial": "non commercial",
    "copyright holder": "copyright owner", "per cent": "percent", "https": "http",
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ENDORSEMENT = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Ends the terms of several licences; advice on their use follows, which many copies leave out.
TERMS_END = "END OF TERMS AND CONDITIONS"


def long_licences() -> list[tuple[str, str]]:
    """Id and text of the licences kept as files, with and without what follows their terms."""
    files = [f for f in resources.files("autoledger.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    whole = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]
    return whole + [(name, text.partition(TERMS_END)[0] + TERMS_END) for name, text in whole if TERMS_END in text]


#: Licence id and text: short whole licences, then one-line notices.
KNOWN = [
    ("MIT", MIT_GRANT),
    ("MIT", "MIT License\n" + MIT_GRANT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{ISC_DISCLAIMER}"),
    ("ISC", f"ISC License\n{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{ISC_DISCLAIMER}"),
    ("0BSD", f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}"),
    ("BSD-2-Clause", f"{BSD_TERMS}\n\n{BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{BSD_TERMS}\n\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_TERMS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{BSD_TERMS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines, each spelled one way."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    text = F.regexp_replace(text, r"all rights reserved\.?", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for one, other in EQUIVALENT.items():
        text = F.replace(text, F.lit(one), F.lit(other))
    return text


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN + long_licences(), "license_id string, text string")


def scan(texts: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with ``license_id``, if its whole text is a known one, and ``notices``.

    ``notices`` lists the licences whose known texts stand as a line of their
    own. Texts longer than any known one are told apart by length before any
    digest is made. Null and empty texts match nothing; rows that repeat a key
    get each other's findings. If known texts share a digest, the smaller id wins.
    """
    digests = known.where(canonical(F.col("text")) != "").groupBy(digest(F.col("text")).alias("_digest")).agg(F.min("license_id").alias("license_id"))
    if digests.count() <= BROADCAST_KNOWN:
        digests = F.broadcast(digests)
    # Only what a digest is made of counts, so no padding hides a licence.
    longest = known.agg(F.max(F.length("text"))).first()[0] or 0
    units = texts.select(F.col(key).alias("_key"), F.posexplode(F.concat(F.array(F.col(text)), F.split(text, "\n"))).alias("_part", "_unit"))
    short = F.length(F.regexp_replace("_unit", COPYRIGHT_LINE + r"|[^\p{L}\p{N}]+", "")) <= 2 * longest
    found = (
        units.where((F.length("_unit") > 0) & short).select("_key", "_part", digest(F.col("_unit")).alias("_digest"))
        .join(digests, "_digest").groupBy("_key")
        .agg(F.min(F.when(F.col("_part") == 0, F.col("license_id"))).alias("license_id"),
             F.array_sort(F.collect_set(F.when(F.col("_part") > 0, F.col("license_id")))).alias("notices"))
    )
    return texts.select(key).join(found, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence and licence notices of every document."""
    return scan(read_table(spark, data_dir, "documents"), known_licences(spark))
