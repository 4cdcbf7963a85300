"""Personal data in texts: wide candidates, boosted trees and calibrated thresholds.

Generators propose e-mail addresses, IP addresses, card and phone numbers, and looser forms
of them.  Candidates that pass the strict rules of their kind are always redacted.  Together
with labelled examples of the looser forms they teach gradient-boosted trees how personal data
looks and what stands around it; looser candidates are redacted where the trees' score reaches
the threshold of their kind.  Thresholds are set for a wanted precision on examples that the
scoring trees have not seen: each fifth of them is scored by trees grown without it.

All features are small integers.  Spark counts the candidates of the whole corpus by features,
a table bounded by the features' values, and the trees are grown on those counts and become a
column expression.  No Python runs in tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.pii_examples import OTHER, PERSONAL
from chainlake.llm.spans import matches, placed
from chainlake.llm.text import stored

FOLDS = 5
KINDS = ("email", "ip", "card", "phone")
FEATURES = ("type", "digits", "length", "joined", "brackets", "cue", "glued", "formed", "listed")
# A start inside a run of the class can only match where the previous match ended.  Repeated groups are
# possessive: any other kind takes a stack frame for each repeat, and a long run overflows the stack.
_RUN = r"(?:(?<![{0}])|\G)[{0}]++"
EMAIL = _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = _RUN.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_EMAIL = r"[A-Za-z0-9._%+-]{2,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]+)++"
LOOSE_PHONE = r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![0-9-])"
ENDINGS = r"(?:\b|_)(?:com|org|net|edu|gov|mil|int|info|biz|name|dev|app|[a-z]{2})$"
CUES = {"email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|pay", "phone": "phone|tel|call|fax|mobile"}


def _candidates(text: Column) -> Column:
    return F.concat(matches(text, "email", EMAIL, "@"), matches(text, "ip", IP, "."), matches(text, "card", CARD), matches(text, "phone", PHONE, "+"),
                    matches(text, "loose email", LOOSE_EMAIL, "at"), matches(text, "loose phone", LOOSE_PHONE))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def worth(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return value - F.when(value > 9, 9).otherwise(0)

    worths = F.transform(F.split(F.reverse(digits), ""), lambda d, i: worth(d, i))
    return F.aggregate(worths, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(match: Column, kind: Column, digits: Column) -> Column:
    """The strict rule of each kind."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "email", True).when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.length(digits).between(13, 19) & passes_luhn(digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def _features(found: DataFrame) -> DataFrame:
    """Adds the integer features, the ``type`` of a candidate among ``KINDS`` and whether it is ``valid``."""
    named = F.regexp_replace("kind", "loose ", "")
    digits = F.regexp_replace("match", "[^0-9]", "")
    cue = F.lit(False)
    for kind, pattern in CUES.items():
        cue = cue | ((named == kind) & F.lower("before").rlike(pattern))
    glued = F.col("before").rlike(r"[A-Za-z0-9/_=#.-]$") | F.col("after").rlike(r"^(?:[A-Za-z0-9/_=]|[.-][A-Za-z0-9])")
    formed = F.when(named == "email", F.regexp_replace("match", r"[\])\x20]+", ".").rlike(ENDINGS)).when(
        named == "phone", F.right(digits, F.lit(10)).rlike("^[2-9][0-9]{2}[2-9]")).otherwise(True)
    listed = F.col("before").rlike(r"[0-9][\s,;|]+$") | F.col("after").rlike(r"^[\s,;|]+[0-9]")
    return (found.withColumn("type", (F.array_position(F.array(*[F.lit(k) for k in KINDS]), named) - 1).cast("int"))
            .withColumn("digits", F.least(F.length(digits), F.lit(20)))
            .withColumn("length", F.least((F.length("match") / 8).cast("int"), F.lit(6)))
            .withColumn("joined", F.when(F.col("match").contains("-"), 2).when(F.col("match").contains(" "), 1).otherwise(0))
            .withColumn("brackets", F.col("match").contains("(").cast("int")).withColumn("cue", cue.cast("int"))
            .withColumn("formed", formed.cast("int")).withColumn("listed", listed.cast("int"))
            .withColumn("glued", glued.cast("int")).withColumn("valid", _valid(F.col("match"), F.col("kind"), digits)))


@dataclass
class BoostedTrees:
    """Trees of depth two: (feature, most, left, right), where left and right are (feature, most, value, value)."""
    trees: list[tuple]
    bias: float
    thresholds: list[float] = field(default_factory=list)  # by kind

    def score(self) -> Column:
        """Log-odds of the features being those of personal data."""
        total = F.lit(self.bias)
        for feature, most, *sides in self.trees:
            left, right = (F.when(F.col(f) <= m, F.lit(a)).otherwise(F.lit(b)) for f, m, a, b in sides)
            total = total + F.when(F.col(feature) <= most, left).otherwise(right)
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        """``score`` of feature rows."""
        total, value = np.full(len(x), self.bias), {name: x[:, i] for i, name in enumerate(FEATURES)}
        for feature, most, *sides in self.trees:
            left, right = (np.where(value[f] <= m, a, b) for f, m, a, b in sides)
            total += np.where(value[feature] <= most, left, right)
        return total

    def accepts(self) -> Column:
        """Whether the score reaches the threshold of the candidate's kind."""
        return self.score() >= F.get(F.array(*[F.lit(t) for t in self.thresholds]), F.col("type"))


def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[float, int, int]:
    """The best (gain, feature, most) of all splits of the rows."""
    worth = lambda rows: slope[rows].sum() ** 2 / (curve[rows].sum() + 1)
    best = (-1.0, 0, 0)
    for feature in range(x.shape[1]):
        for most in np.unique(x[:, feature])[:-1]:
            side = x[:, feature] <= most
            best = max(best, (worth(side) + worth(~side), feature, int(most)))
    return best


def _labelled(spark: SparkSession) -> DataFrame:
    """The loose candidates of the labelled examples with their ``fold``, features and whether they are ``personal``."""
    rows = spark.createDataFrame([(i % FOLDS, text, personal) for texts, personal in ((PERSONAL, True), (OTHER, False))
                                  for i, text in enumerate(texts)], "fold int, text string, personal boolean")
    found = rows.select("fold", "personal", F.explode(_candidates(F.col("text"))).alias("m")).select("fold", "personal", "m.*")
    return _features(found.where(F.col("kind").startswith("loose")))


def _table(counted: DataFrame) -> np.ndarray:
    return np.array([tuple(r) for r in counted.orderBy(*counted.columns[:-2]).collect()], np.int64).reshape(-1, len(counted.columns))


def _grown(x: np.ndarray, good: np.ndarray, bad: np.ndarray, rounds: int, rate: float) -> BoostedTrees:
    """Trees for feature rows with their numbers of good and bad candidates."""
    bias = float(np.log((good.sum() + 1) / (bad.sum() + 1)))
    score, trees = np.full(len(x), bias), []
    for _ in range(rounds if len(x) > 1 else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = good - (good + bad) * chance, (good + bad) * chance * (1 - chance)
        _, feature, most = _split(x, slope, curve)
        sides, first = [], x[:, feature] <= most
        for rows in (first, ~first):
            _, f, m = _split(x[rows], slope[rows], curve[rows])
            inner = rows & (x[:, f] <= m), rows & (x[:, f] > m)
            values = [float(rate * slope[r].sum() / (curve[r].sum() + 1)) for r in inner]
            for r, value in zip(inner, values):
                score[r] += value
            sides.append((FEATURES[f], m, *values))
        trees.append((FEATURES[feature], most, *sides))
    return BoostedTrees(trees, bias)


def boost(strict: np.ndarray, labelled: np.ndarray, precision: float = 0.95, rounds: int = 12, rate: float = 0.4) -> BoostedTrees:
    """Grow trees on counted feature rows, each followed by its numbers of good and bad candidates.

    ``strict`` candidates weigh as much as the ``labelled`` ones in total; the latter start with
    their fold.  The threshold of a kind is the lowest score from which on its labelled
    candidates keep the precision, scored by trees grown without their fold; a kind without
    any accepts none.
    """
    fold, labelled = labelled[:, 0], labelled[:, 1:]

    def grown(known: np.ndarray) -> BoostedTrees:
        scale = known[:, -2:].sum() / max(1, strict[:, -2:].sum())
        good, bad = np.concatenate([strict[:, -2:] * scale, known[:, -2:]]).T
        return _grown(np.concatenate([strict, known])[:, :-2], good, bad, rounds, rate)

    unseen = np.zeros(len(labelled))
    for held in (fold == f for f in np.unique(fold)):
        unseen[held] = grown(labelled[~held]).scores(labelled[held])
    model, (good, bad) = grown(labelled), labelled[:, -2:].T
    for kind in range(len(KINDS)):
        own = np.flatnonzero(labelled[:, 0] == kind)
        reached = [(value, own[unseen[own] >= value]) for value in np.unique(unseen[own])]
        enough = [value for value, rows in reached if good[rows].sum() >= precision * (good[rows] + bad[rows]).sum()]
        model.thresholds.append(float(min(enough, default=np.inf)) - 1e-9)
    return model


def personal_spans(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = 0.95) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters, end exclusive,
    ``strict``), by kind and start.

    Strict spans passed the rules of their kind; the others were accepted by the trees and
    overlap no strict one.  Candidates that fail a checksum or range are never accepted.
    Null and empty texts have no spans.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = stored(spark, docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("at"), _candidates(text).alias("found")),
                  "personal-candidates")
    found = _features(placed(rows.where(F.size("found") > 0).select("at", F.explode("found").alias("m")).select("at", "m.*")))
    strict = found.where(~F.col("kind").startswith("loose")).groupBy(*FEATURES).agg(F.count_if("valid"), F.count_if(~F.col("valid")))
    labelled = _labelled(spark).groupBy("fold", *FEATURES).agg(F.count_if("personal"), F.count_if(~F.col("personal")))
    trees = boost(_table(strict), _table(labelled), precision)
    order = Window.partitionBy("at").orderBy("start", "end")
    covered = ((F.max(F.when(F.col("valid"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"))
               | (F.min(F.when(F.col("valid"), F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing)) < F.col("end")))
    kept = (found.withColumn("covered", F.coalesce(covered, F.lit(False)))
            .where(F.col("valid") | (F.col("kind").startswith("loose") & ~F.col("covered") & trees.accepts())))
    spans = kept.groupBy("at").agg(F.array_sort(F.collect_set(F.struct("type", "start", "end", "valid"))).alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])
    return rows.select("at", "doc_id").join(spans, "at", "left").select("doc_id", F.transform(
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)), lambda s: F.struct(
            F.get(names, s["type"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["valid"].alias("strict"))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets, such as ``<email>``; overlapping spans count as one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    pieces = F.aggregate(ordered, start, lambda a, s: F.when(s["start"] < a["end"], F.struct(
        a["text"].alias("text"), F.greatest(a["end"], s["end"]).cast("long").alias("end"))).otherwise(F.struct(
            F.concat(a["text"], F.substring(text, (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int")), F.lit("<"), s["kind"], F.lit(">")).alias("text"),
            s["end"].cast("long").alias("end"))))
    return F.when(F.size(spans) > 0, F.concat(pieces["text"], F.substring(text, (pieces["end"] + 1).cast("int"), F.length(text)))).otherwise(text)
