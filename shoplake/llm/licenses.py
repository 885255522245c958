"""Find known licences by the digest of their normalised text.

Case, punctuation, white space, copyright lines and equivalent spellings are
evened out; what is left of a whole text is hashed and looked up in a table of
known licences. Each document is looked up as a whole, and each of its lines
as a text of its own, so that one-line notices under other text are found too.

Defined results: null and empty texts and those that are nothing but copyright
lines match nothing; repeated rows get equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.quality_rules import let

# Spellings that licence matching treats as equal, as (words, what they become).
SAME_SPELLING = (
    ("licence", "license"), ("sub license", "sublicense"), ("copyright owner", "copyright holder"), ("whilst", "while"),
    ("favour", "favor"), ("authoris", "authoriz"), (" v2 ", " version 2 "), (" v3 ", " version 3 "),
    (" gpl ", " gnu general public license "), (" cc by ", " creative commons attribution "),
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_2_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_3_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_2, _BSD_3 = _BSD_2_GRANT + _BSD_DISCLAIMER, _BSD_2_GRANT + _BSD_3_CLAUSE + _BSD_DISCLAIMER

# Licence identifiers and texts: whole licences and the notices that stand for them.
KNOWN_LICENSES = (
    ("MIT", _MIT_GRANT), ("MIT", "MIT License\n" + _MIT_GRANT), ("MIT", "The MIT License\n" + _MIT_GRANT),
    ("ISC", _ISC_GRANT), ("ISC", "ISC License\n" + _ISC_GRANT),
    ("BSD-2-Clause", _BSD_2), ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_2),
    ("BSD-3-Clause", _BSD_3), ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD_3),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
)

# Digests of long licences, as ``digest`` gives them; several for those often given without their appendix.
LONG_LICENSES = (
    ("Apache-2.0", "6074c3536c43b739207170b87d1681477d0f07374ed3d862ba461334cce848e3"),
    ("Apache-2.0", "f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe"),
    ("Apache-2.0", "6aa661403864282a4d084f1551e8149a5f1a7b5e8b05b6db8e1a8a28d0badc64"),
    ("Artistic-1.0-Perl", "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702"),
    ("CC0-1.0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GFDL-1.2", "452eaadd998b06b62a51be424c021eea5228803a2773e147818b9cd429a60d64"),
    ("GFDL-1.3", "35656b50d0c9bbf9a2cea420ec4ee5a9248ab08ad3dbef9f8c2487b4694fd694"),
    ("GPL-1.0", "eafda7cb5e995143f4d45ef2107eb160d6856afabed7c48b1b317303bc40a7e6"),
    ("GPL-1.0", "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc"),
    ("GPL-1.0", "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70"),
    ("GPL-2.0", "633db8412bbb99b0672b664e80d260461a3f7fb1c14a45c614eb6124876ce2a7"),
    ("GPL-2.0", "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34"),
    ("GPL-2.0", "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808"),
    ("GPL-3.0", "a6be575cbadc9f73ba234c59c23c029d43940af260f1fa65252a6f7f299dce8e"),
    ("GPL-3.0", "a700ef9a30824c85306cfff3b2fbfc67435cfef60233323af5131b7a8dc1ab48"),
    ("GPL-3.0", "670e75cc2d7d4bec40833b2ff3da80b59d9599b098ec4fb0811fbdd53d4b7e3d"),
    ("LGPL-2.0", "4f1621391bab8826800007ed9146ee28a9d74a3a483e0335611cd339ae0ee1ce"),
    ("LGPL-2.0", "66b4416fed722b119c08a4c93164fe7e4393904ddfebd70b7c5d67f55c9c341b"),
    ("LGPL-2.0", "54a6c3821aef50c4ea766df5c9d96a2034836ea458ad32d4d67fd58efd3ea7ec"),
    ("LGPL-2.1", "725c9860374b1aabcccb77a65d3a61de16069786c4e0fa2729c9ba2dc6ab9b7c"),
    ("LGPL-2.1", "827c0ba8dd815a7441fe91c3331b2098760cc0b9e11f7918bfab0f8188c45b56"),
    ("LGPL-2.1", "651c34f3244a526ba2541f9d69d4ed35e3d889ba59c8c58d7197b0922210effb"),
    ("LGPL-3.0", "3ede7494a82fe6f9c1d0a28646ae309d51b9cc301b39d60d0de3be5c1869bd38"),
    ("MPL-1.1", "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986"),
    ("MPL-2.0", "6fedd8db6adb0e102fc0f69b9e1501d2edaf25940e34910831cab46f9f5d4e4d"),
)

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"


def plain_lines(text: Column) -> Column:
    """``text`` in lower case, line by line, without punctuation and copyright lines."""
    def without_copyright(x: Column) -> Column:
        marked = x.contains("copyright") | x.contains("(c)") | x.contains("©") | x.contains("all rights reserved")
        return F.when(marked, F.regexp_replace(x, COPYRIGHT_LINE, " ")).otherwise(x)

    return F.regexp_replace(let(F.lower(text), without_copyright), r"[^\p{L}\p{N}\n]+", " ")


def joined(lines: Column) -> Column:
    """Plain lines as one."""
    return F.regexp_replace(lines, r" ?\n[ \n]*", " ")


def digest(words: Column) -> Column:
    """SHA-256 of plain words after equivalent spellings are evened out."""
    out = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, becomes in SAME_SPELLING:
        out = F.replace(out, F.lit(spelling), F.lit(becomes))
    return F.coalesce(F.sha2(F.trim(out), 256), F.lit(""))


def known_digests(spark: SparkSession, licenses=KNOWN_LICENSES, digests=LONG_LICENSES) -> DataFrame:
    """One row per digest of short tables of (identifier, text) and (identifier, digest) pairs."""
    pairs = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in licenses])
    table = spark.range(1).select(F.inline(pairs))
    table = table.select("license", digest(joined(plain_lines(F.col("text")))).alias("digest"))
    if digests:
        table = table.union(spark.range(1).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("license"), F.lit(known).alias("digest")) for name, known in digests]))))
    found = table.groupBy("digest").agg(F.min("license").alias("license"))
    return F.broadcast(found.where(F.col("digest") != F.sha2(F.lit(""), 256)))


def find_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """doc_id, the licence that is the whole text, and the sorted licences of single lines.

    ``licenses`` has the columns digest and license, one row per digest.
    """
    known = known_digests(docs.sparkSession) if licenses is None else licenses
    texts = docs.select("doc_id", plain_lines(F.coalesce("text", F.lit(""))).alias("text"))
    whole = F.struct(F.lit(True).alias("whole"), joined(F.col("text")).alias("text"))
    lines = F.transform(F.array_distinct(F.split("text", "\n")), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text")))
    parts = texts.select("doc_id", F.explode(F.concat(F.array(whole), lines)).alias("part"))
    hits = (parts.select("doc_id", "part.whole", digest(F.col("part.text")).alias("digest")).join(known, "digest")
            .groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
                                   F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses"))
            .withColumnRenamed("doc_id", "hit_id"))
    return docs.select("doc_id").join(hits, F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id", "text_license", F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses"))
