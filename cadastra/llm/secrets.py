"""Find secrets in texts by known forms and by sliding-window Shannon entropy.

Everything here is a column expression: texts never leave the JVM.  Known
forms are assignments to password-like names, cloud access keys and long
hexadecimal strings.  Any other unbroken string of 20 or more characters is a
candidate: a window slides over it, the counts of the characters in the window
are updated for the one that enters and the one that leaves, and the string is
reported when the highest entropy exceeds the threshold of its character
class, unless the allow-list explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BASE_KINDS = ("assign", "access", "hex")
ENTROPY_KINDS = ("entropy_hex", "entropy_base64")
KINDS = BASE_KINDS + ENTROPY_KINDS

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# Least entropy, in bits per character, of a random-looking window of each class.
THRESHOLDS = {"entropy_hex": 2.9, "entropy_base64": 3.7}
# Long strings that are no secrets: words and paths without digits, plain
# numbers, UUIDs, and values that say they are examples.
ALLOWED = (
    r"^[^0-9]+$",
    r"^[0-9_/+-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|dummy|placeholder|xxxx",
)

_SPANS = "array<struct<start:int,end:int,found:string,value:string>>"


def _matches(text: Column, pattern: str, value_group: int = 0) -> Column:
    """All non-overlapping matches, leftmost first, with their places in code points.

    The text between matches gives the places: each match starts where the gaps
    and matches before it end.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value"))
    parts = F.transform(parts, lambda x: F.struct(x["gap"].alias("gap"), x["found"].alias("found"), x["value"].alias("value")))
    spans = F.aggregate(parts, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window over an ASCII string.

    Entropy is log2(w) - sum(n * log2(n)) / w over the character counts n of a
    window of w characters; each step corrects the sum for two counts only.
    """
    codes = F.transform(F.split(string, r"(?!^)(?!\z)", -1), lambda c: F.ascii(c))
    leaving = F.concat(F.array_repeat(F.lit(-1), window), codes)
    moves = F.arrays_zip(codes.alias("enters"), leaving.alias("leaves"))
    moves = F.transform(moves, lambda m: F.struct(m["enters"].alias("enters"), m["leaves"].alias("leaves")))
    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("best")
    )

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        more = F.get(state["counts"], enters)
        less = F.when(leaves >= 0, F.get(state["counts"], leaves)).otherwise(0)
        changed = state["sum"] + _weight(more + 1) - _weight(more) + _weight(less - 1) - _weight(less)
        total = F.when(enters == leaves, state["sum"]).otherwise(changed)
        counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int"))
        seen = state["seen"] + 1
        best = F.when(seen >= window, F.greatest(state["best"], F.log2(F.lit(float(window))) - total / window)).otherwise(state["best"])
        moved = F.struct(counts.alias("counts"), total.alias("sum"), seen.alias("seen"), best.alias("best"))
        return F.when(enters.isNull(), state).otherwise(moved)

    return F.aggregate(moves, start, step, lambda state: state["best"])


def _random_looking(span: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | span["found"].rlike(pattern)
    least = F.when(span["found"].rlike("^[0-9A-Fa-f]+$"), THRESHOLDS["entropy_hex"]).otherwise(THRESHOLDS["entropy_base64"])
    return F.when(allowed, False).otherwise(highest_entropy(span["found"]) >= least)


def _named(spans: Column, kind: Column | str) -> Column:
    def name(s: Column) -> Column:
        label = F.lit(kind) if isinstance(kind, str) else F.when(s["found"].rlike("^[0-9A-Fa-f]+$"), ENTROPY_KINDS[0]).otherwise(ENTROPY_KINDS[1])
        order = F.array_position(F.array(*map(F.lit, KINDS)), label).cast("int")
        return F.struct(s["start"].alias("start"), order.alias("order"), s["end"].alias("end"), label.alias("kind"))

    return F.transform(spans, name)


def secret_spans(text: Column) -> Column:
    """Spans of secrets in a text column: an array of (start, order, end, kind), by start and then kind.

    Places count code points, the end exclusive.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 6)
    random = F.filter(_matches(text, CANDIDATE), _random_looking)
    return F.array_sort(
        F.concat(
            _named(assigned, "assign"), _named(_matches(text, ACCESS), "access"), _named(_matches(text, HEX), "hex"), _named(random, None)
        )
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; other columns are ignored, repeated rows stay."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret in ``text``; texts without secrets are unchanged."""
    marked = docs.withColumn("_secret_spans", secret_spans(F.col("text")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        before = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], before).otherwise(done["text"]).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    masked = F.when(F.size("_secret_spans") > 0, F.aggregate("_secret_spans", start, step, rest)).otherwise(F.col("text"))
    return marked.withColumn("text", masked).drop("_secret_spans")
