"""Scores texts for toxicity with weak supervision.

Many voters look at a text: each says whether a certain word occurs, or a word
that goes on after a certain beginning, or a pattern of shouting.  No voter is
reliable, and some say the same thing twice.  A generative label model estimates
how often each votes on toxic and on clean texts, and how far voters agree beyond
that, from the votes on all documents and the labels that some have.  Its
posterior is calibrated on the labelled texts; a label that a text has is the
strongest evidence in it.  All documents then train a linear classifier on these
posteriors, and that gives the scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.llm import arrow_text as A
from tasador.session import reliable_checkpoint

#: Labelled ids whose texts the lexicon is drawn from, at most.
LEXICON_IDS = 20_000
#: Lengths in bytes of the beginnings that may enter the lexicon beside whole words of any length, and how many do.
STEM_BYTES = (4, 5, 6, 7, 8)
LEXICON_STEMS = 240
#: Lexicon voters, strongest first; the others only inform the classifier.
LEXICON_VOTERS = 120
PATTERNS = ("exclamations", "capitals")
VOTERS = LEXICON_VOTERS + len(PATTERNS)
#: How sure the posterior is of a label that is given.
LABEL_TRUST = 0.99
#: What a text without a label weighs for the classifier, against 1 for one with a label.
UNLABELLED_WEIGHT = 0.1
ROUNDS = 4

_LETTER = A.byte_class((0x61, 0x7A), (0x80, 0xFF))


def stems(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, hashes and counts of the words and word beginnings of each text; only the ``wanted`` ones if given.

    A beginning counts only where the word goes on, so it differs from the whole word.
    """
    found = []
    for first, stop in A.text_slices(column):
        data, bounds = A.text_bytes(column.slice(first, stop - first))
        data = A.TO_LOWER[data]
        start, end = A.spans(_LETTER[data])
        row = np.repeat(np.arange(first, stop, dtype=np.uint64), np.diff(np.searchsorted(start, bounds)))
        for size in (0, *STEM_BYTES):  # 0 stands for whole words
            fits = end - start > size
            stem = A.span_hashes(data, start[fits], start[fits] + size if size else end[fits]) + np.uint64(size)
            rows = row[fits]
            if wanted is not None:
                keep = np.isin(stem, wanted)
                stem, rows = stem[keep], rows[keep]
            _, once, times = np.unique(stem ^ A.mix(rows + np.uint64(1)), return_index=True, return_counts=True)
            found.append((rows[once], stem[once], times))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def learn_lexicon(texts: DataFrame, known: DataFrame) -> np.ndarray:
    """The beginnings of words that tell toxic texts from clean ones best, strongest first, as hashes."""
    # The ids are drawn first: at most LEXICON_IDS of them go to the texts, and no text is shuffled.
    ids = known.where("label is not null").join(texts.select("id"), "id", "left_semi").orderBy(
        F.xxhash64("id"), "id").limit(LEXICON_IDS)

    def count(batches):
        for batch in batches:
            row, stem, _ = stems(batch.column("text"))
            toxic = batch.column("label").to_numpy()[row.astype(np.int64)]
            each, back = np.unique(stem, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(each.view(np.int64)), pa.array(np.bincount(back, toxic, len(each))),
                 pa.array(np.bincount(back, 1 - toxic, len(each)))], ["stem", "toxic", "clean"])

    drawn = reliable_checkpoint(texts.join(F.broadcast(ids), "id").select("text", "label"))
    n = drawn.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = n[0] or 0.0, n[1] - (n[0] or 0.0)
    if not toxic or not clean:
        return np.empty(0, np.uint64)
    counted = drawn.mapInArrow(count, "stem long, toxic double, clean double").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    p, q = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    gain = p * F.log(p / q) + (1 - p) * F.log((1 - p) / (1 - q))
    best = counted.where((F.col("toxic") >= 3) & (p > q)).orderBy(gain.desc(), "stem").limit(LEXICON_STEMS)
    return np.array([x[0] for x in best.select("stem").collect()], np.int64).view(np.uint64)


VOTES = T.StructType([T.StructField("number", T.ArrayType(T.IntegerType())), T.StructField("times", T.ArrayType(T.IntegerType()))])


def votes(column: pa.Array, lexicon: np.ndarray) -> pa.Array:
    """Per text, the numbers of the lexicon stems and patterns that occur, and how often each does."""
    row, stem, times = stems(column, lexicon)
    order = np.argsort(lexicon)
    number = order[np.searchsorted(lexicon[order], stem)] if len(lexicon) else np.empty(0, np.int64)
    number = np.where(number < LEXICON_VOTERS, number, number + len(PATTERNS))
    rows, numbers, counts = [row.astype(np.int64)], [number], [times]
    for first, stop in A.text_slices(column):
        data, bounds = A.text_bytes(column.slice(first, stop - first))
        small, capital = (data >= 0x61) & (data <= 0x7A), (data >= 0x41) & (data <= 0x5A)
        marks, small, capital = (A.per_text(x, bounds) for x in (data == 0x21, small, capital))
        for i, hit in enumerate((20 * marks > np.diff(bounds), capital > small)):
            rows.append(first + np.flatnonzero(hit))
            numbers.append(np.full(int(hit.sum()), LEXICON_VOTERS + i))
            counts.append(np.ones(int(hit.sum()), np.int64))
    rows, numbers, counts = (np.concatenate(x) for x in (rows, numbers, counts))
    order = np.lexsort((numbers, rows))
    bounds = pa.array(np.searchsorted(rows[order], np.arange(len(column) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(bounds, pa.array(x[order], pa.int32())) for x in (numbers, counts)], ["number", "times"])


def dense(found: pa.StructArray, width: int, counted: bool = False) -> np.ndarray:
    """Votes as rows of zeros and ones, or of ln(1 + count); numbers from ``width`` on are left out."""
    out = np.zeros((len(found), width))
    lists = found.field("number")
    number, times = lists.flatten().to_numpy(), found.field("times").flatten().to_numpy()
    row = np.repeat(np.arange(len(found)), np.diff(lists.offsets.to_numpy()))
    inside = number < width
    out[row[inside], number[inside]] = np.log1p(times[inside]) if counted else 1
    return out


class LabelModel:
    """How voters behave on toxic and clean texts.

    Built from weighted sums over the texts of each class: their number, the
    votes of each voter and the joint votes of each pair.
    """

    def __init__(self, sums: np.ndarray):
        number = sums[:, 0] + 1e-9
        rate = (sums[:, 1:VOTERS + 1] + 0.05) / (number[:, None] + 0.1)
        joint = sums[:, VOTERS + 1:].reshape(2, VOTERS, VOTERS) / number[:, None, None]
        spread = np.sqrt(rate * (1 - rate)) + 1e-6
        agree = (joint - rate[:, :, None] * rate[:, None, :]) / (spread[:, :, None] * spread[:, None, :])
        agree = np.clip(agree ** 2, 0, 1).mean(axis=0)  # the variance they share; chance adds up to little
        np.fill_diagonal(agree, 1)
        self.agree, self.weight = agree, 1 / agree.sum(axis=1)
        self.prior = np.log((number[1] + 1) / (number[0] + 1))
        self.yes, self.no = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        self.slope, self.shift = 1.0, 0.0

    def odds(self, votes: np.ndarray) -> np.ndarray:
        """The logarithm of the odds that each text is toxic, before calibration.

        Voters that repeat each other share one voice where both vote; a lone vote counts in full.
        """
        voices = votes / np.maximum(votes @ self.agree, 1)
        return np.clip(self.prior + voices @ self.yes + (1 - votes) @ (self.no * self.weight), -50, 50)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic, given its votes."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.odds(votes) + self.shift, -50, 50)))

    def calibrate(self, odds: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> None:
        """Fits slope and shift so that the posterior matches how many of the ``texts`` with such odds are toxic."""
        x, b = np.column_stack([odds, np.ones(len(odds))]), np.array([self.slope, self.shift])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -50, 50)))
            bend = (x.T * (texts * p * (1 - p))) @ x + np.eye(2)
            b = b + np.linalg.solve(bend, x.T @ (toxic - texts * p) - (b - (1, 0)))
        self.slope, self.shift = b


def fit_labels(voted: DataFrame) -> LabelModel:
    """Expectation maximisation over all texts; a known label stands, the others follow the posterior."""
    model = None
    for _ in range(ROUNDS):
        def sums(batches, model=model):
            total = np.zeros((2, 1 + VOTERS + VOTERS ** 2))
            for batch in batches:
                found = dense(batch.column("found"), VOTERS)
                label = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
                known = ~np.isnan(label)
                toxic = np.where(known, label, model.posterior(found) if model else 0)
                for side, share in enumerate((1 - toxic, toxic)):
                    share = share * known if model is None else share
                    total[side, 0] += share.sum()
                    total[side, 1:VOTERS + 1] += share @ found
                    total[side, VOTERS + 1:] += (found.T @ (found * share[:, None])).ravel()
            flat = total.ravel()
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "value"])

        flat = np.zeros(2 * (1 + VOTERS + VOTERS ** 2))
        for x in voted.select("found", "label").mapInArrow(sums, "at long, value double").groupBy("at").agg(
                F.sum("value").alias("value")).collect():  # one row per pair of voters at most
            flat[x["at"]] = x["value"]
        model = LabelModel(flat.reshape(2, -1))

        @F.arrow_udf(T.DoubleType())
        def odds(column: pa.Array) -> pa.Array:
            return pa.array(np.round(model.odds(dense(column, VOTERS)), 1))

        # At most a thousand rows, since the odds are rounded and bounded.  The labels keep every round on course.
        seen = voted.where("label is not null").select(odds.asNondeterministic()("found").alias("odds"), "label").groupBy("odds").agg(
            F.count("*").cast("double"), F.sum("label"))
        model.calibrate(*np.array(seen.collect(), float).reshape(-1, 3).T)
    return model


def score(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> DataFrame:
    """Every row's id and its ``score`` from 0 to 1, higher for likelier toxic.

    Only the rows of ``labels`` that are passed in teach anything.  Null and
    empty texts are scored like texts on which no voter votes.  If the labels
    hold one class only, or none, every score is the share of toxic labels, or 0.
    Repeated ids in ``labels`` count once, as toxic if any row says so.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("double")).alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    lexicon = learn_lexicon(texts, known)
    if not len(lexicon):
        share = known.agg(F.avg("label")).first()[0] or 0.0
        return texts.select(F.col("id").alias(id_col), F.lit(float(share)).alias("score"))

    @F.arrow_udf(VOTES)
    def vote(column: pa.Array) -> pa.Array:
        return votes(column, lexicon)

    found = reliable_checkpoint(texts.select("id", vote.asNondeterministic()("text").alias("found")))
    voted = reliable_checkpoint(found.join(known, "id", "left"))
    model, width = fit_labels(voted), len(lexicon) + VOTERS

    @F.arrow_udf(T.DoubleType())
    def posterior(column: pa.Array) -> pa.Array:
        return pa.array(model.posterior(dense(column, VOTERS)))

    # Texts with the same votes are one row for the classifier, so it learns from all of them.
    alike = voted.groupBy("found").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("known_toxic"), F.count("label").alias("known"))
    given = F.col("known_toxic") * LABEL_TRUST + (F.col("known") - F.col("known_toxic")) * (1 - LABEL_TRUST)
    guessed = (F.col("n") - F.col("known")) * UNLABELLED_WEIGHT
    toxic = given + guessed * posterior.asNondeterministic()("found")
    judged = reliable_checkpoint(alike.select("found", (F.col("known") + guessed).alias("n"), toxic.alias("toxic")))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("toxic")).alias("weight")))).alias("y")

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measured(column: pa.Array) -> pa.Array:
        rows = dense(column, width, counted=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(rows.ravel()))

    features = array_to_vector(measured.asNondeterministic()("found"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(
        judged.select(sides, features.alias("features")).select("y.*", "features").where("weight > 0"))
    slope, base = fitted.coefficients.toArray(), fitted.intercept

    @F.arrow_udf(T.DoubleType())
    def judge(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(dense(column, width, counted=True) @ slope + base))))

    return found.select(F.col("id").alias(id_col), judge("found").alias("score"))
