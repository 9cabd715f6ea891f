r"""Personal data in text, found and redacted with Spark expressions only.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Loose patterns propose more spans, which may overlap: anything with an
at sign, long numbers, long mixed tokens. Boosted trees judge those by their
format and by the text before them. The trees learn from the spans themselves:
one with the format of personal data, or named as such by the words before it,
is an example, the others are counterexamples.
A span is redacted from the score at which nearly all examples of a held-out
part are right.

Matches are surrounded by a control character and the text is split there, so
the lengths of the parts give all positions in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.storage import stored
from paysight.sources.tables import read_table

# Possessive quantifiers and look-behinds keep matching linear in the text.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "contact": r"[^\s@]{1,64}@[^\s@]{1,255}",
    "number": r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SECRET_NAME = r"(?i)(?:token|secret|passw|key|credential)\w*\W{0,6}$"
PHONE_NAME = r"(?i)\b(?:tel|telephone|phone|mobile|cell|fax|call)\b(?:\W{1,3}(?:number|no|nr|us|me|is|at)\b)?\W{0,4}$"
CARD_NAME = r"(?i)\b(?:card|visa|mastercard|amex)\b(?:\W{1,3}(?:number|no|nr|is)\b)?\W{0,4}$"
# Phone numbers as written within a country: (555) 010-9999, 1-555-010-9999; 020 7946 0018.
AREA_PHONE = r"^(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)[\x20.-]?|[2-9][0-9]{2}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"
TRUNK_PHONE = r"^\(?0[1-9][0-9]{0,4}\)?(?:[\x20.-]{1,2}[0-9]{2,8}){1,4}$"
DATE = r"^(?:[12][0-9]{3}([.-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([.-])[0-3]?[0-9]\2[12][0-9]{3})(?![0-9])"
# Cards of 13 to 15 digits by their issuers' first digits.
SHORT_CARD = r"^(?:4[0-9]{12}|3[0689][0-9]{12}|3[47][0-9]{13}|(?:2131|1800)[0-9]{11})$"
MARK = "\u0001"
CONTEXT_CHARS = 40
# Parts of a text whose lengths are summed up once, to find positions behind them.
BLOCK_PARTS = 100
# Spans are compared, and texts rewritten, within cells of so many characters.
CELL_CHARS = 2_048
# The precision that the trees must reach.
PRECISION = 0.95
SPAN = "struct<kind: string, begin: int, end: int, value: string, before: string>"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches, leftmost first, with positions in characters.

    Every second part of the marked text is a match. Its position is the length
    of the blocks of parts before its own, and of the parts before it there.
    """
    marked = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda a, b: a + b)
    block = F.lit(BLOCK_PARTS)

    def spans(parts: Column, lengths: Column, starts: Column) -> Column:
        def span(match: Column) -> Column:
            before = match * 2 - 1  # parts before this one
            first = before - before % block
            begin = starts[(first / block).cast("int")] + total(F.slice(lengths, first + 1, before % block))
            return F.struct(
                F.lit(kind).alias("kind"), begin.alias("begin"), (begin + lengths[before]).alias("end"),
                parts[before].alias("value"), F.right(parts[before - 1], F.lit(CONTEXT_CHARS)).alias("before"),
            )

        return F.transform(F.sequence(F.lit(1), (F.size(parts) / 2).cast("int")), span)

    def starts_of(lengths: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(lengths), block)
        totals = F.transform(first, lambda i: total(F.slice(lengths, i, block)))
        return _bound(totals, lambda t: F.transform(t, lambda _, k: total(F.slice(t, F.lit(1), k))))

    def found(parts: Column) -> Column:
        return _bound(
            F.transform(parts, F.length),
            lambda lengths: _bound(starts_of(lengths), lambda starts: spans(parts, lengths, starts)),
        )

    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    return _bound(marked, lambda parts: F.when(F.size(parts) > 1, found(parts)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _validator(kind: str):
    return lambda span: _valid(kind, span["value"])


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their checks, by kind and then position."""
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    kinds = []
    for kind, pattern in BASE_PATTERNS.items():
        possible = text.contains("@") if kind == "email" else text.rlike("[0-9]")
        found = F.filter(_spans(text, kind, pattern), _validator(kind))
        kinds.append(F.when(possible, found).otherwise(none))
    return F.concat(*kinds)


def _is_phone(span: Column) -> Column:
    """Whether a number is written like a phone number or named as one."""
    value = span["value"]
    size = F.length(_digits(value))
    national = value.rlike(AREA_PHONE) | (value.rlike(TRUNK_PHONE) & size.between(9, 11))
    named = span["before"].rlike(PHONE_NAME) & size.between(7, 15)
    return (value.startswith("+") & _valid("phone", value)) | ((national | named) & ~value.rlike(DATE))


def _is_card(span: Column) -> Column:
    """Whether a number with a right check digit has a card's format or is named as one."""
    digits = _digits(span["value"])
    named = span["before"].rlike(CARD_NAME) & F.length(digits).between(13, 15)
    possible = F.length(digits).between(16, 19) | digits.rlike(SHORT_CARD) | named
    return F.when(possible, passes_luhn(digits)).otherwise(False)


def _features(span: Column) -> Column:
    value, before = span["value"], span["before"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    flag = lambda condition: condition.cast("double")
    return F.array(
        F.length(value).cast("double"), count("[0-9]"), count("[a-z]"), count("[A-Z]"), count(r"\."),
        count(r"[\x20()-]"), F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        flag(value.startswith("+")), flag(value.contains("@")), flag(value.rlike(r"\.[A-Za-z]{2,}\W*$")),
        flag(before.rlike(SECRET_NAME)), flag(before.rlike("[\"'=:]\\s*$")),
        flag((span["kind"] == "number") & (_is_phone(span) | _is_card(span))),
    )


def _is_example(span: Column) -> Column:
    """Whether a proposed span is personal data by its format or the words before it."""
    value = span["value"]
    contact = value.rlike(rf"^\W*{BASE_PATTERNS['email']}\W*$")
    number = _valid("ip", value) | _is_card(span) | _is_phone(span)
    secret = span["before"].rlike(SECRET_NAME)
    kind = span["kind"]
    return F.when(kind == "contact", contact).when(kind == "number", number).otherwise(secret)


def loose_spans(text: Column) -> Column:
    """Spans proposed by the loose patterns, with ``features``."""
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    kinds = []
    for kind, pattern in LOOSE_PATTERNS.items():
        possible = text.contains("@") if kind == "contact" else text.rlike("[0-9]")
        kinds.append(F.when(possible, _spans(text, kind, pattern)).otherwise(none))
    return F.transform(F.concat(*kinds), lambda s: s.withField("features", _features(s)))


@dataclass
class Trees:
    """Boosted trees as nested (feature, limit, below, above) or a value, with their weights."""

    trees: list
    weights: list[float]
    threshold: float

    def margin(self, features: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, below, above = node
            return F.when(features[feature] <= limit, value(below)).otherwise(value(above))

        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            total = total + value(tree) * weight
        return total

    def accepts(self, features: Column) -> Column:
        return 1 / (1 + F.exp(-2 * self.margin(features))) >= self.threshold


def _nodes(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), split.threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


def span_model(docs: DataFrame, precision: float = PRECISION, seed: int = 0) -> Trees:
    """Fit the trees on the proposed spans of all documents.

    Spans with equal features count as one row with a weight, so the rows grow
    with the different formats and not with the texts. Without examples of both
    kinds no proposed span is accepted.
    """
    late = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(4)) == 0).alias("late")
    spans = docs.select(late, F.explode(loose_spans(_clean("text"))).alias("span"))
    spans = spans.select("late", "span.features", _is_example(F.col("span")).cast("double").alias("example"))
    key = ["features", "example", "late"]
    rows = spans.groupBy(*key).agg(F.count("*").cast("double").alias("n")).sortWithinPartitions(*key)
    rows = stored(rows.select(array_to_vector("features").alias("vector"), "example", "late", "n"), "spans")
    if rows.filter("NOT late").agg(F.count_distinct("example")).first()[0] < 2:
        return Trees([], [], 2.0)
    model = GBTClassifier(
        featuresCol="vector", labelCol="example", weightCol="n", maxIter=10, maxDepth=3, seed=seed
    )
    model = model.fit(rows.filter("NOT late"))
    score = F.floor(vector_to_array("probability")[1] * 100) / 100
    scored = model.transform(rows.filter("late")).groupBy(score.alias("score"))
    counts = scored.agg(F.sum(F.col("example") * F.col("n")), F.sum("n")).orderBy(F.desc("score")).collect()
    threshold, right, total = 2.0, 0.0, 0
    for low, examples, n in counts:  # at most 101 rows
        right, total = right + examples, total + n
        if right >= precision * total:
            threshold = float(low)
    trees = [_nodes(tree._call_java("rootNode")) for tree in model.trees]
    return Trees(trees, list(model.treeWeights), max(threshold, 0.5))


def _clean(column: str) -> Column:
    """The text without the control character that marks matches; no pattern tells the two apart."""
    return F.translate(F.coalesce(F.col(column), F.lit("")), MARK, "\u0002")


def _by_cell(spans: Column, text: Column) -> Column:
    """For each cell of ``CELL_CHARS`` characters, the spans that reach into it."""
    cells = F.sequence(F.lit(0), (F.length(text) / CELL_CHARS).cast("int"))
    inside = lambda s, cell: (s["begin"] < (cell + 1) * CELL_CHARS) & (s["end"] > cell * CELL_CHARS)
    return F.transform(cells, lambda cell: F.filter(spans, lambda s: inside(s, cell)))


def _meets(span: Column, cells: Column, test) -> Column:
    """Whether ``test`` holds for a span that shares a cell with ``span``."""
    first = (span["begin"] / CELL_CHARS).cast("int")
    last = (span["end"] / CELL_CHARS).cast("int")
    return F.exists(F.slice(cells, first + 1, last - first + 1), lambda cell: F.exists(cell, test))


def added_spans(text: Column, base: Column, model: Trees) -> Column:
    """Proposed spans that the trees accept and that no base span overlaps.

    Of these, one that lies within another is left out.
    """

    def apart(good: Column) -> Column:
        overlaps = lambda s: lambda b: (s["begin"] < b["end"]) & (b["begin"] < s["end"])
        return _bound(_by_cell(base, text), lambda cells: F.filter(good, lambda s: ~_meets(s, cells, overlaps(s))))

    def outermost(good: Column) -> Column:
        size = lambda s: s["end"] - s["begin"]
        within = lambda s: lambda b: (
            (b["begin"] <= s["begin"]) & (b["end"] >= s["end"]) & ((size(b) > size(s)) | (b["kind"] < s["kind"]))
        )
        return _bound(_by_cell(good, text), lambda cells: F.filter(good, lambda s: ~_meets(s, cells, within(s))))

    good = F.filter(loose_spans(text), lambda s: model.accepts(s["features"]))
    good = F.transform(good, lambda s: s.dropFields("features"))
    return _bound(good, lambda g: F.when(F.size(g) > 0, _bound(apart(g), outermost)).otherwise(g))


def find_personal_data(docs: DataFrame, model: Trees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``base`` and ``added`` spans of each text, beside the columns ``keep``.

    Positions count characters from 0, the end is exclusive. A null text is
    empty and has no spans. Repeated rows are handled alone, and columns other
    than ``keep`` and ``text`` are not read.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), _clean("text").alias("cleaned"))
    rows = rows.withColumn("base", base_spans(F.col("cleaned")))
    rows = rows.withColumn("added", added_spans(F.col("cleaned"), F.col("base"), model))
    return rows.select("kept.*", "base", "added")


def redacted(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping spans become one. ``n_chars``, where there is such a column,
    follows the new text. Null texts stay null.
    """
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = find_personal_data(rows, model, ("document",))
    spans = F.array_sort(
        F.transform(F.concat("base", "added"), lambda s: F.struct(s["begin"], s["end"], s["kind"]))
    )
    text = F.col("document.text")

    def replaced(own: Column, cell: Column) -> Column:
        """A cell's text, with the label of each span in the cell where it begins."""
        first = cell * CELL_CHARS
        part = F.substring(text, first + 1, F.lit(CELL_CHARS))

        def replace(state: Column, span: Column) -> Column:
            between = F.substring(part, state["at"] - first + 1, F.greatest(span["begin"] - state["at"], F.lit(0)))
            label = F.when(span["begin"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">")))
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.concat(state["text"], between, F.coalesce(label, F.lit(""))).alias("text"),
            )

        start = F.struct(first.alias("at"), F.lit("").alias("text"))
        rest = lambda state: F.concat(
            state["text"], F.substring(part, state["at"] - first + 1, F.greatest(first + CELL_CHARS - state["at"], F.lit(0)))
        )
        return F.aggregate(own, start, replace, rest)

    whole = _bound(spans, lambda s: F.array_join(F.transform(_by_cell(s, text), replaced), ""))
    new = F.when(F.size(spans) > 0, whole).otherwise(text)
    document = F.col("document").withField("text", new)
    if "n_chars" in docs.columns:
        length = F.length(new).cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", length)
    return found.select(document.alias("document")).select("document.*")


def _listed(spans: Column) -> Column:
    parts = lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, parts), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base_sha256`` (SHA-256 of those spans as ``kind:begin:end``, joined by
    commas) and ``spans`` (these and the added ones, in the same form).
    """
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, span_model(docs))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    every = F.concat("base", F.array_sort("added"))
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
    )
