"""Personal data: wide candidate generators, boosted trees, calibrated thresholds.

Patterns propose spans, among them loose ones that overlap the strict kinds. Strict spans that
pass their checks always count. Loose spans (addresses with the ``@`` spelt out, phone numbers without a country code) are
judged by gradient-boosted trees over the format of the span and the text around it.

The trees learn from the strict spans of the corpus. Each one is written the way people hide or shorten it, in
its own context, as an example; the same digits in the forms of part numbers, quantities and plain figures are the
counterexamples. So every phone number in the corpus teaches both sides, and more of them never make phone
numbers harder to find. Everything runs on Spark's own functions and its machine-learning library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Strict kinds in the order that settles ties, then loose ones. The possessive forms and the
#: look-behinds match what the plain patterns would, without trying every start of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "hidden_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9-]|\.[0-9])",
}
STRICT = ("email", "ip", "card", "phone")
LOOSE = ("hidden_email", "local_phone")

#: What a text must hold before a pattern is tried on it.
_HINTS = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9]"),
    "phone": lambda t: t.contains("+"),
    "hidden_email": lambda t: t.rlike(r"[(\[] ?at ?[)\]]"),
    "local_phone": lambda t: t.rlike(r"[0-9][\x20.-]?[0-9]{3}"),
}

#: Characters of context on either side of a span.
CONTEXT = 24
#: The precision that thresholds aim at, and the steps between 0 and 1 in which they are sought.
PRECISION = 0.98
THRESHOLD_STEPS = 10_000

_FEATURES = {
    "n_chars": lambda h, b, a: F.length(h),
    "n_digits": lambda h, b, a: F.regexp_count(h, F.lit("[0-9]")),
    "n_letters": lambda h, b, a: F.regexp_count(h, F.lit("[A-Za-z]")),
    "n_groups": lambda h, b, a: F.regexp_count(h, F.lit("[A-Za-z0-9]+")),
    "n_dots": lambda h, b, a: F.regexp_count(h, F.lit(r"\.")),
    "n_dashes": lambda h, b, a: F.regexp_count(h, F.lit("-")),
    "n_brackets": lambda h, b, a: F.regexp_count(h, F.lit(r"[(\[]")),
    "at_sign": lambda h, b, a: h.rlike(r"@|[(\[] ?at ?[)\]]").cast("int"),
    "trunk_prefix": lambda h, b, a: h.rlike(r"^\(?0|^\(").cast("int"),
    "last_group": lambda h, b, a: F.length(F.regexp_extract(h, "([0-9]*)$", 1)),
    "touches_left": lambda h, b, a: b.rlike(r"[A-Za-z0-9._/=\x22-]$").cast("int"),
    "touches_right": lambda h, b, a: a.rlike(r"^[A-Za-z0-9_/=\x22-]").cast("int"),
    "named_left": lambda h, b, a: b.rlike(r"(?i)(mail|write|phone|tel|call|ring|fax|mobile|contact|reach)( to| me| us| at| on)?[^A-Za-z]*$").cast("int"),
    "code_left": lambda h, b, a: b.rlike(r"(?i)\b(version|v|no|nr|number|id|isbn|issn|doi|rfc|part|item|order|ref|serial)[^A-Za-z]*$").cast("int"),
    "unit_right": lambda h, b, a: a.rlike(r"(?i)^ ?(%|€|\$|(km|kg|g|mm?|cm|mb|gb|eur|usd|euros?|dollars?|pcs|pieces|units|words|people)\b)").cast("int"),
}


def valid_ip(hit: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def valid_card(hit: Column) -> Column:
    """14 to 19 digits whose Luhn checksum is right."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1).cast("int")
        total = total + (digit if place % 2 == 0 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def strict_span(kind: Column, hit: Column) -> Column:
    """Whether a span of a strict kind passes the checks of its kind."""
    n_digits = F.length(F.regexp_replace(hit, "[^0-9]", ""))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", valid_ip(hit))
        .when(kind == "card", valid_card(hit))
        .when(kind == "phone", n_digits.between(10, 15))
        .otherwise(False)
    )


def _pieces(text: Column, kind: str) -> Column:
    """Each match of a pattern with the gap before it, then the rest of the text."""

    def piece(gap: Column, hit: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(gap).cast("long").alias("gap"),
            hit.alias("hit"),
            F.right(gap, F.lit(CONTEXT)).alias("before"),
            F.left(gap, F.lit(CONTEXT)).alias("head"),
        )

    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(_HINTS[kind](text), F.zip_with(F.split(text, PATTERNS[kind], -1), matches, piece)).otherwise(F.array())


def candidate_spans(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row_id, id, kind, start, stop, hit, before, after, strict)``; a null kind if a row has none.

    Positions are code points. A pattern's matches and the gaps between them add up to
    the text, so running sums of their lengths give the positions, and only short pieces leave the scan.
    """
    found = [_pieces(F.coalesce(F.col("text"), F.lit("")), kind) for kind in PATTERNS]
    rows = df.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = rows.select("row_id", "id", F.posexplode_outer(F.flatten(F.array(*found))).alias("at", "piece")).select(
        "row_id", "id", "at", "piece.*"
    )
    order = Window.partitionBy("row_id", "kind").orderBy("at")
    length = F.coalesce(F.length("hit"), F.lit(0))
    stop = F.sum(F.col("gap") + length).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = pieces.withColumn("stop", stop).withColumn("start", F.col("stop") - length)
    placed = placed.withColumn("after", F.lead("head").over(order)).withColumn("strict", strict_span(F.col("kind"), F.col("hit")))
    return placed.where(F.col("hit").isNotNull() | F.col("at").isNull() | (F.col("at") == 0)).select(
        "row_id", "id", F.when(F.col("hit").isNotNull(), F.col("kind")).alias("kind"), "start", "stop", "hit", "before", "after", "strict"
    )


def with_features(spans: DataFrame) -> DataFrame:
    hit, before, after = F.col("hit"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    return spans.withColumns({name: make(hit, before, after).cast("double") for name, make in _FEATURES.items()})


@dataclass
class SpanModel:
    """Boosted trees and the least score that keeps a span; no trees if none could be fitted."""

    trees: PipelineModel | None = None
    threshold: float = 1.0


def lessons(spans: DataFrame) -> DataFrame:
    """``(draw, hit, before, after, label)``: examples and counterexamples made from strict addresses and phone numbers."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    area, middle, end = F.substring(digits, -10, 3), F.substring(digits, -7, 3), F.substring(digits, -4, 4)
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    pick = lambda words: F.element_at(F.array(*map(F.lit, words)), (F.pmod("draw", F.lit(len(words))) + 1).cast("int"))
    called = F.concat(before, pick(["phone ", "call ", "Tel: ", "mobile ", "call me on "]))
    coded = F.concat(before, pick(["part no. ", "order ", "item ", "version ", "ISBN ", "serial number "]))
    measured = F.concat(pick([" km", " EUR", " pieces", " kg", " words"]), after)

    def lesson(hit: Column, before: Column, after: Column, label: int) -> Column:
        return F.struct(hit.alias("hit"), before.alias("before"), after.alias("after"), F.lit(float(label)).alias("label"))

    spaced, grouped = F.concat(F.lit("0"), area, F.lit(" "), middle, end), F.concat_ws(" ", area, middle, end)
    bracketed, halves = F.concat(F.lit("("), area, F.lit(") "), middle, F.lit("-"), end), F.concat_ws(" ", F.substring(digits, -8, 4), end)
    phones = F.array(
        *(lesson(hit, before, after, 1) for hit in (spaced, bracketed)),
        *(lesson(hit, called, after, 1) for hit in (spaced, bracketed, grouped, halves)),
        *(lesson(hit, coded, after, 0) for hit in (spaced, grouped, halves)),
        *(lesson(hit, before, measured, 0) for hit in (grouped, halves)),
        lesson(halves, before, after, 0),
    )
    hidden = F.array(*(lesson(F.regexp_replace("hit", "@", mark), before, after, 1) for mark in (" (at) ", "[at]")))
    made = spans.select("draw", F.explode(F.when(F.col("kind") == "phone", phones).otherwise(hidden)).alias("lesson"))
    return made.select("draw", "lesson.*")


def weighted_lessons(spans: DataFrame) -> DataFrame:
    """The :func:`lessons` of every different strict span as ``(label, held_out, *features, weight)``.

    Lessons with equal features are one row that weighs as much as all of them, so the trees learn from the
    whole corpus while their input grows only with the variety of its spans. A fifth of the spans is held out.
    """
    usable = spans.where(F.col("strict") & F.col("kind").isin("email", "phone")).select("kind", "hit", "before", "after")
    usable = usable.dropDuplicates(["hit", "before", "after"]).withColumn("draw", F.xxhash64("hit", "before", "after"))
    examples = with_features(lessons(usable)).withColumn("held_out", F.pmod("draw", F.lit(5)) == 0)
    return examples.groupBy("label", "held_out", *_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_spans(spans: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Fit the trees on the lessons of all strict spans and calibrate their threshold.

    The threshold is the lowest score from which on the lessons of the held-out spans reach ``precision``.
    """
    examples = stored(weighted_lessons(spans), "span-examples")
    training, held_out = examples.where("not held_out"), examples.where("held_out")
    if training.select("label").distinct().count() < 2:
        return SpanModel()
    trees = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            GBTClassifier(maxIter=20, maxDepth=4, seed=7, checkpointInterval=-1, weightCol="weight"),
        ]
    ).fit(training)
    step = F.floor(_score() * THRESHOLD_STEPS)
    scored = trees.transform(held_out).select(step.alias("step"), "weight", (F.col("label") * F.col("weight")).alias("good"))
    above = Window.orderBy(F.desc("step")).rangeBetween(Window.unboundedPreceding, 0)
    levels = scored.groupBy("step").agg(F.sum("good").alias("good"), F.sum("weight").alias("found"))
    levels = levels.withColumn("share", F.sum("good").over(above) / F.sum("found").over(above))
    least = levels.where(F.col("share") >= precision).agg(F.min("step")).first()[0]
    return SpanModel(trees, max(0.5, least / THRESHOLD_STEPS)) if least is not None else SpanModel()


def _score() -> Column:
    return vector_to_array("probability")[1]


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text; one row per input row.

    Returns ``(id_col, spans)``, an array of ``(start, place, kind, stop, strict)`` by start and then by
    kind; positions are code points, the stop exclusive. Strict spans of different kinds may overlap. A
    span that only the trees select is added where it overlaps none of them. Null and
    empty texts have no spans. Other columns are not read.
    """
    spans = stored(candidate_spans(df, id_col, text_col), "candidate-spans")
    model = fit_spans(spans)
    in_text = Window.partitionBy("row_id").orderBy("start")
    strict_stop = F.max(F.when(F.col("strict"), F.col("stop"))).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    next_strict = F.min(F.when(F.col("strict"), F.col("start"))).over(in_text.rangeBetween(0, Window.unboundedFollowing))
    marked = spans.withColumn("clear", (F.coalesce(strict_stop, F.lit(-1)) <= F.col("start")) & (F.coalesce(next_strict, F.col("stop")) >= F.col("stop")))
    base = marked.where("kind is null or strict").select("row_id", "id", "kind", "start", "stop", "strict")
    chosen = base
    if model.trees is not None:
        loose = with_features(marked.where(F.col("kind").isin(*LOOSE) & F.col("clear")))
        scored = model.trees.transform(loose).where(_score() >= model.threshold)
        chosen = base.union(scored.select("row_id", "id", "kind", "start", "stop", "strict"))
    place = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    one = F.when(F.col("kind").isNotNull(), F.struct("start", place.alias("place"), "kind", "stop", "strict"))
    rows = spans.select("row_id", "id").distinct()
    found = chosen.groupBy("row_id").agg(F.array_sort(F.collect_list(one)).alias("spans"))
    return rows.join(found, "row_id", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")
    )
