"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of five words, weighted by how often they occur. A term draws
gamma variates r and c and an offset from its own hash; its weight decides which of the
term's levels is sampled and with what priority. Of all terms in a stratum the one with the
best priority goes into the fingerprint, together with its level. Two documents agree in a
stratum with a probability equal to the generalised Jaccard similarity (sum of minima over sum
of maxima of the weights) of their terms there, so the share of strata in which they agree
estimates that similarity.

Each term belongs to one of 128 strata by its hash and is sampled once, which keeps the cost
per word constant. So that a frequent term does not count as little as a rare one, weight is
cut into layers of at most ``LAYER``, each a term of its own.

The variates are drawn in an order that saves most of the work. A term of weight 1 has a
priority that is exponentially distributed. It is drawn first, from the term's hash such that
it grows with it; the others follow from their distribution given that priority. More weight
never makes a priority worse. Of the terms that occur once, only the smallest hash of each
stratum can therefore win, and variates are needed for that one and for repeated terms only.

Everything is a column expression on a single row; no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import with_shingles

WORDS = 5
STRATUM_BITS = 7
LAYER = 2

# A sample packed into one long, so that sorting puts the best of each stratum first: 7 bits for
# the stratum, 32 for the priority (its logarithm, from -64 to 64 in steps of 2**-25) and 24 for
# the term and its level.
_PRIORITY_SHIFT, _STRATUM_SHIFT = 24, 56
_TERM_MASK = (1 << 24) - 1


def _stratum(term: str) -> str:
    return f"shiftrightunsigned({term}, {64 - STRATUM_BITS})"


def _uniform(bits: str) -> str:
    """Turn the low 32 bits into a number between 0 and 1, both excluded."""
    return f"((({bits}) & 4294967295) + 0.5D) / 4294967296.0D"


def with_signature(docs: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: for each stratum with terms its number and sample as one integer, sorted.

    A text with fewer than five words is one term, one without words has no samples; null
    counts as empty. White space between words makes no difference.
    """
    low = (1 << (64 - STRATUM_BITS)) - 1
    steps = {
        # Where a new term starts in the sorted hashes.
        "__runs": "filter(transform(__terms, (t, i) -> if(i = 0 OR t != __terms[i - 1], i, -1)), i -> i >= 0)",
        # Terms that occur once or start a stratum.
        "__firsts": f"""transform(filter(__runs, i -> i = 0 OR {_stratum('__terms[i]')} != {_stratum('__terms[i - 1]')}),
            i -> struct(__terms[i] AS term, if(__terms[i] = get(__terms, i + 1), {LAYER}, 1) AS weight))""",
        "__repeated": """filter(transform(__runs, (s, j) -> struct(
            s, coalesce(get(__runs, j + 1), size(__terms)) - s AS weight)), r -> r.weight > 1)""",
        "__layers": f"""concat(__firsts, flatten(transform(__repeated, r -> transform(
            sequence(0, (r.weight - 1) div {LAYER}), k -> struct(
                if(k = 0, __terms[r.s], xxhash64(__terms[r.s], k)) AS term,
                cast(least(r.weight - k * {LAYER}, {LAYER}) AS int) AS weight)))))""",
        "__draws": f"""transform(__layers, t -> struct(
            t.term, t.weight, -ln(1 - ((t.term & {low}L) + 0.5D) / {low + 1}.0D) AS first,
            xxhash64(t.term, -1) AS bits))""",
        # c = first * stretch, r = s + q and the offset 1 - s / r, where s = ln(stretch).
        "__stretched": f"""transform(__draws, d -> struct(
            d.term, d.weight, ln(d.first) AS log_first, ln(1 - ln({_uniform('d.bits')}) / d.first) AS s,
            -ln({_uniform('shiftrightunsigned(d.bits, 32)')}) AS q))""",
        "__levels": """transform(__stretched, d -> struct(
            d.term, d.log_first, d.s, d.s + d.q AS r,
            if(d.weight = 1, 0L, floor((ln(d.weight) - d.s) / (d.s + d.q) + 1)) AS level))""",
        # The logarithm of the priority is ln(c) - r * (level - offset + 1).
        "__packed": f"""sort_array(transform(__levels, d ->
            shiftleft({_stratum('d.term')}, {_STRATUM_SHIFT})
            | shiftleft(cast(least(greatest(d.log_first - d.r * d.level + 64, 0D), 127.99D)
                             * {1 << 25} AS bigint), {_PRIORITY_SHIFT})
            | (xxhash64(d.term, d.level) & {_TERM_MASK}L)))""",
        "__best": f"""filter(__packed, (p, i) -> i = 0
            OR shiftright(p, {_STRATUM_SHIFT}) != shiftright(__packed[i - 1], {_STRATUM_SHIFT}))""",
        out_col: f"""transform(__best, p -> cast(
            shiftleft(shiftright(p, {_STRATUM_SHIFT}), 24) | (p & {_TERM_MASK}L) AS int))""",
    }
    out = with_shingles(docs, text_col, "__terms", WORDS)
    for name, sql in steps.items():
        out = out.withColumn(name, F.expr(sql))
    return out.drop("__terms", *[s for s in steps if s != out_col])


def as_text(signature: Column) -> Column:
    """A signature as a string: eight hexadecimal digits per sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures, 0 to 1: agreeing strata over strata in which
    either has terms. Two texts without words are alike."""
    def strata(s):
        return F.transform(s, lambda x: F.shiftright(x, 24))

    in_either = F.size(F.array_union(strata(a), strata(b)))
    return F.when(in_either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / in_either)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``signature`` and ``fingerprint`` for every row of ``docs``. Equal texts have
    equal fingerprints; the empty string stands for a text without words. Repeated rows are
    treated alike; other columns are ignored."""
    signed = with_signature(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                            "text", "signature")
    return signed.select("doc_id", "signature", as_text(F.col("signature")).alias("fingerprint"))
