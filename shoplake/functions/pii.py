"""Personal-data detection and masking as column expressions.

Detectors (the policy's three info types):

* ``EMAIL_ADDRESS`` - :data:`EMAIL`, likelihood ``VERY_LIKELY``;
* ``PHONE_NUMBER`` - :data:`PHONE` (needs a ``+`` country code), ``LIKELY``;
* ``INDONESIA_NIK`` - a maximal run of ``[A-Za-z0-9_]`` that is exactly 16
  digits; ``LIKELY`` when ``NIK`` or ``KTP`` occurs in the 20 characters
  before it, else ``POSSIBLE``.

Matches are leftmost, greedy and non-overlapping per type, as Java's regex
``find`` loop produces them. Positions are 1-based and count characters.
A match's start is recovered from ``split`` on the same pattern: the text
before match i is the pieces 0..i joined with matches 0..i-1, so
``start_i = 1 + sum(len(piece_j), j <= i) + sum(len(match_j), j < i)``,
computed with a logarithmic-depth prefix sum over the array.
Everything stays in JVM expressions; no text goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
PHONE = r"\+[0-9]{1,3}[ -]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ -]?[0-9]{3,4}[ -]?[0-9]{3,5}"
# Exactly 16 digits with no word character on either side: a whole token.
NIK = r"(?<![A-Za-z0-9_])[0-9]{16}(?![A-Za-z0-9_])"
NIK_CONTEXT = ["NIK", "KTP"]
NIK_CONTEXT_CHARS = 20

LIKELIHOODS = ["POSSIBLE", "LIKELY", "VERY_LIKELY"]
MASK_CHAR = "*"
MASK_COUNT = 4

FINDING_TYPE = "array<struct<start:int,length:int,info_type:string,likelihood:string>>"


def _quick_check(info_type: str, text: Column) -> Column:
    """Cheap test that lets most texts skip a detector's regex entirely."""
    if info_type == "EMAIL_ADDRESS":
        return F.instr(text, "@") > 0
    if info_type == "PHONE_NUMBER":
        return F.instr(text, "+") > 0
    return text.rlike("[0-9]{16}")


def _running_ends(items: Column) -> Column:
    """Add ``e``, the running sum of ``s``, to an array of ``struct(m, s)``.

    A Hillis-Steele scan in O(n log n): pass k adds to every element the
    one 2^k places before it, and ceil(log2 n) passes complete the sums.
    ``aggregate`` carries the whole array from pass to pass, so each array is
    computed once per row.
    """
    n = F.size(items)
    passes = F.ceil(F.log2(n.cast("double"))).cast("int")
    start = F.transform(items, lambda x: F.struct(x["m"].alias("m"), x["s"].alias("e")))

    def one_pass(acc, k):
        shift = F.pow(F.lit(2), k).cast("int")
        return F.transform(acc, lambda x, i: F.struct(
            x["m"].alias("m"),
            (x["e"] + F.when(i >= shift, acc[i - shift]["e"]).otherwise(F.lit(0))).alias("e")))

    return F.when(n > 1, F.aggregate(F.sequence(F.lit(0), passes - 1), start, one_pass)).otherwise(start)


def match_spans(text: Column, pattern: str) -> Column:
    """Array of ``struct(start, length, value)`` for every match of ``pattern``.

    With pieces p_j between the matches m_j, match i starts after
    p_0 m_0 ... m_(i-1) p_i, so its start is one plus the running sum of
    ``len(p_j) + len(m_j)`` up to i, minus ``len(m_i)``.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    # Zipping pads the matches with one null against the last piece.
    pairs = F.filter(F.arrays_zip(matches.alias("m"), pieces.alias("p")), lambda x: x["m"].isNotNull())
    steps = F.transform(pairs, lambda x: F.struct(
        x["m"].alias("m"), (F.length(x["p"]) + F.length(x["m"])).alias("s")))
    return F.transform(_running_ends(steps), lambda x: F.struct(
        (F.lit(1) + x["e"] - F.length(x["m"])).alias("start"), F.length(x["m"]).alias("length"),
        x["m"].alias("value")))


def _nik_likelihood(text: Column, start: Column) -> Column:
    begin = F.greatest(start - F.lit(NIK_CONTEXT_CHARS), F.lit(1))
    before = F.substring(text, begin, start - begin)
    near = F.lit(False)
    for word in NIK_CONTEXT:
        near = near | (F.instr(before, word) > 0)
    return F.when(near, F.lit("LIKELY")).otherwise(F.lit("POSSIBLE"))


def findings(text: Column) -> Column:
    """All findings in ``text`` as an array of (start, length, info_type, likelihood)."""
    def typed(info_type, pattern, likelihood_of):
        spans = F.when(_quick_check(info_type, text), match_spans(text, pattern))
        return F.coalesce(
            F.transform(spans, lambda s: F.struct(
                s["start"].alias("start"), s["length"].alias("length"),
                F.lit(info_type).alias("info_type"), likelihood_of(s["start"]).alias("likelihood"))),
            F.array().cast(FINDING_TYPE))

    email = typed("EMAIL_ADDRESS", EMAIL, lambda _: F.lit("VERY_LIKELY"))
    phone = typed("PHONE_NUMBER", PHONE, lambda _: F.lit("LIKELY"))
    nik = typed("INDONESIA_NIK", NIK, lambda start: _nik_likelihood(text, start))
    return F.when(text.isNull(), F.array().cast(FINDING_TYPE)).otherwise(F.concat(email, phone, nik))


def likelihood_rank(likelihood: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LIKELIHOODS))):
        rank = F.when(likelihood == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def at_least(found: Column, floor: str = "LIKELY") -> Column:
    """Findings whose likelihood is at or above ``floor``."""
    level = LIKELIHOODS.index(floor)
    return F.filter(found, lambda f: likelihood_rank(f["likelihood"]) >= F.lit(level))


def first_n(found: Column, limit: int = 100) -> Column:
    """The ``limit`` findings that come first by start, then by info type."""
    ordered = F.array_sort(F.transform(found, lambda f: F.struct(
        f["start"].alias("start"), f["info_type"].alias("info_type"),
        f["length"].alias("length"), f["likelihood"].alias("likelihood"))))
    return F.slice(ordered, 1, limit)


def mask_matches(text: Column, pattern: str, char: str = MASK_CHAR, count: int = MASK_COUNT) -> Column:
    """Replace the last ``count`` characters of every match with ``char``."""
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def tail_masked(m):
        keep = F.greatest(F.length(m) - F.lit(count), F.lit(0))
        return F.concat(F.substring(m, 1, keep), F.repeat(F.lit(char), F.length(m) - keep))

    joined = F.zip_with(pieces, matches,
                        lambda p, m: F.concat(F.coalesce(p, F.lit("")),
                                              F.coalesce(tail_masked(m), F.lit(""))))
    return F.array_join(joined, "")


def mask_text(text: Column) -> Column:
    """Mask phone numbers and e-mail addresses; national ids are left as they are.

    E-mail addresses are masked first and phone numbers in the result. Masked
    characters of an e-mail address are letters, dots or hyphens, which no
    phone number contains, so this equals masking the union of both types'
    positions in the original text.
    """
    step1 = F.when(_quick_check("EMAIL_ADDRESS", text), mask_matches(text, EMAIL)).otherwise(text)
    return F.when(_quick_check("PHONE_NUMBER", step1), mask_matches(step1, PHONE)).otherwise(step1)


def with_masked(df, text_col: str, out_col: str):
    """Add ``out_col``, the masked ``text_col``, in two projections.

    Same result as :func:`mask_text`, but the e-mail pass is a column of its
    own, so the phone pass reads it instead of recomputing it per use.
    """
    text = F.col(text_col)
    step1 = df.withColumn(
        "_email_masked",
        F.when(_quick_check("EMAIL_ADDRESS", text), mask_matches(text, EMAIL)).otherwise(text))
    masked = F.col("_email_masked")
    return (step1.withColumn(out_col, F.when(_quick_check("PHONE_NUMBER", masked),
                                             mask_matches(masked, PHONE)).otherwise(masked))
            .drop("_email_masked"))
