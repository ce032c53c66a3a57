"""Quality rules for documents: fixed limits, and robust multivariate outliers.

Every text gets a few statistics.  Within each language and source, the minimum
covariance determinant finds the centre and spread of the most concentrated
three quarters of the documents, whatever the rest looks like.  The fewer
documents a source has, the more its estimates lean on those of its language.
Documents at an improbable Mahalanobis distance from that centre are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.storage import bounded, materialized
from shopfloor.llm.texts import map_texts, only, text_key

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
UPPER = bytes(range(65, 91))
PUNCTUATION = b"!\"'(),-./:;?@[]_{}~"
REPEAT_WORDS = 5

#: Square roots of shares, which steadies their spread, and the logarithm of the
#: mean word length; beside each the smallest standard deviation assumed.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_upper / word_chars)": 0.05,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.10,
    "sqrt(n_repeat_words / n_words)": 0.10,
}
#: Share of a group's documents from which its centre and spread are estimated.
CORE = 0.75
#: Chance of rejecting a document that follows its group's normal distribution.
REJECTED = 1e-9
#: A source's own estimates count by n / (n + this), n its documents, and those of its
#: language for the rest; so do a language's beside those of all documents.
FEW_ROWS = 50
#: A text's distance counts by n / (n + this), n its words: shares in short texts scatter more.
FEW_WORDS = 30
ROUNDS = 6

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper long, n_punctuation long"
)


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first one included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    windows, values = ids[:n], len(known)
    for i in range(1, size):
        if values * len(known) >= 2**62:  # number the windows so far anew, that the next word fits in
            seen, windows = np.unique(windows, return_inverse=True)
            values = len(seen)
        windows, values = windows * len(known) + ids[i : i + n], values * len(known)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += twice
    covered[size : size + n] -= twice
    return int(np.count_nonzero(np.cumsum(covered)))


def statistics(text: bytes) -> tuple[int, ...]:
    """The values that ``STATISTICS`` names, of the whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = sum(map(len, words))
    continued = len(text) - len(text.decode("utf-8", "replace")) if not text.isascii() else 0
    return (
        len(words),
        size - continued,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, UPPER)),
        len(text) - len(text.translate(None, PUNCTUATION)),
    )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``lang``, ``source`` and its ``STATISTICS``."""
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), text_key(text).alias("text_key"), "lang", "source", F.col(f"`{text}`").alias("text")
    )
    return map_texts(rows, "text", STATISTICS, statistics)


def chi_square(share: float, degrees: int) -> float:
    """The quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    z, part = NormalDist().inv_cdf(share), 2 / (9 * degrees)
    return degrees * (1 - part + z * part**0.5) ** 3


def _square_distance(size: int) -> F.Column:
    """Squared Mahalanobis distance of the array ``x`` from ``centre``, by the inverse covariance ``inverse``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum(
        (F.col("inverse")[i * size + j] * off[i] * off[j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)),
        F.lit(0.0),
    )


def core_estimates(rows: DataFrame, floors: list[float], core: float = CORE, rounds: int = ROUNDS) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``part`` of ``rows`` (``part``, ``x`` array of doubles).

    Starts from medians and quartiles.  Each round then takes the ``core`` share
    nearest to the centre and computes centre and covariance from it, which
    never raises the determinant.  A round is one aggregation: rows are summed
    by distance class (a sixteenth of a power of two), so tasks pass on a few
    sums for each part, however large it is.

    Returns ``part``, ``centre``, ``inverse`` and ``scale``, the factor that
    gives squared distances a chi-square distribution in normal data.
    """
    size = len(floors)
    least = np.diag(np.square(floors))
    start = rows.groupBy("part").agg(
        *[F.percentile(F.round(F.col("x")[i], 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}") for i in range(size)]
    )
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(floors[i])) for i in range(size)]
    start = start.select(
        "part",
        F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"),
        F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("inverse"),
        F.lit(1.0).alias("scale"),
    )
    estimates = materialized(start)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]

    def concentrate(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("class")
        last = int(np.searchsorted(group["n"].cumsum(), core * group["n"].sum()))
        near = group.iloc[: last + 1].drop(columns=["part", "centre", "inverse"]).sum()
        move = np.array([near[f"s{i}"] for i in range(size)]) / near["n"]
        spread = np.zeros((size, size))
        for i, j in pairs:
            spread[i, j] = spread[j, i] = near[f"p{i}_{j}"] / near["n"] - move[i] * move[j]
        first = group.iloc[0]
        return pd.DataFrame(
            {
                "part": [first["part"]],
                "centre": [np.asarray(first["centre"]) + move],
                "inverse": [np.linalg.inv(spread + least).ravel()],
                "scale": [max(1.0, 2 ** ((group.iloc[last]["class"] + 1) / 16) / chi_square(core, size))],
            }
        )

    for _ in range(rounds):
        before, near = estimates, bounded(estimates)
        sums = (
            rows.join(near, "part")
            .withColumn("class", F.floor(16 * F.log2(_square_distance(size) + 1e-6)))
            .groupBy("part", "class")
            .agg(
                F.count(F.lit(1)).alias("n"),
                *[F.sum(off[i]).alias(f"s{i}") for i in range(size)],
                *[F.sum(off[i] * off[j]).alias(f"p{i}_{j}") for i, j in pairs],
            )
            .join(near.select("part", "centre", "inverse"), "part")
        )
        # The exchange by part comes after the sums are complete, else it would carry those of every task.
        estimates = materialized(sums.repartition("part").groupBy("part").applyInPandas(concentrate, start.schema))
    # The last round's scale belongs to the distances before it.
    return materialized(before.drop("scale").join(estimates.select("part", "scale"), "part"))


def shrunk(own: tuple, wider: tuple, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance between those of a group of ``n`` documents and of the ``wider`` one around it.

    The covariance lies on the geometric path between both, so that a few odd
    documents in a small group don't widen it much.
    """
    weight = n / (n + FEW_ROWS)
    root = np.linalg.cholesky(wider[1])
    half = np.linalg.solve(root, own[1])
    values, vectors = np.linalg.eigh(np.linalg.solve(root, half.T))
    turned = root @ vectors
    return weight * own[0] + (1 - weight) * wider[0], (turned * values**weight) @ turned.T


def place_estimates(places: DataFrame, estimates: DataFrame) -> DataFrame:
    """``place``, ``centre`` and ``inverse`` for each of ``places`` (``place``, ``language`` and their rows ``n``, ``n_language``).

    ``estimates`` are the ``core_estimates`` of places, languages and ``all``.
    """
    everything = estimates.where("part = 'all'").first()  # one row, or none if there are no places
    rows = places
    for part in ("place", "language"):
        found = estimates.select(F.col("part").alias(part), F.struct("centre", "inverse", "scale").alias(f"of_{part}"))
        rows = rows.join(found, part)
    columns = [F.col(f"of_{part}.{name}").alias(f"{name}_{part}") for part in ("place", "language") for name in ("centre", "inverse", "scale")]

    def estimate(centre, inverse, scale: float) -> tuple[np.ndarray, np.ndarray]:
        return np.asarray(centre), np.linalg.inv(np.reshape(inverse, (len(centre), -1))) * scale

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                language, place = (estimate(*(row[f"{name}_{part}"] for name in ("centre", "inverse", "scale"))) for part in ("language", "place"))
                language = shrunk(language, estimate(everything["centre"], everything["inverse"], everything["scale"]), row["n_language"])
                centre, spread = shrunk(place, language, row["n"])
                out.append((row["place"], centre, np.linalg.inv(spread).ravel()))
            yield pd.DataFrame(out, columns=["place", "centre", "inverse"])

    return rows.select("place", "n", "n_language", *columns).mapInPandas(combine, "place string, centre array<double>, inverse array<double>")


def verdicts(found: DataFrame) -> DataFrame:
    """``found``, a materialized table of ``document_statistics``, with ``base_failed``, ``distance`` and ``kept``.

    Texts of under 10 words, or with over a fifth of their words in repeated
    windows, fail at once and have no distance.  Missing languages and sources
    count as values of their own.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    passed = found.where("not base_failed").withColumn("language", F.to_json(F.struct("lang")))
    passed = passed.withColumn("place", F.to_json(F.struct("lang", "source")))
    # Every round below reads these rows again: as few partitions as their size asks for, however many the texts had.
    rows = materialized(passed.select(*found.columns, "place", "language", F.array(*[F.expr(f) for f in FEATURES]).alias("x")).hint("rebalance"))
    parts = F.explode(F.array("place", "language", F.lit("all"))).alias("part")
    estimates = core_estimates(rows.select(parts, "x"), list(FEATURES.values()))
    places = materialized(rows.groupBy("place", "language").agg(F.count(F.lit(1)).alias("n")))
    places = places.join(places.groupBy("language").agg(F.sum("n").alias("n_language")), "language")
    estimates = materialized(place_estimates(places, estimates))
    weight = F.col("n_words") / (F.col("n_words") + FEW_WORDS)
    distance = F.sqrt(weight * _square_distance(len(FEATURES)))
    limit = chi_square(1 - REJECTED, len(FEATURES)) ** 0.5
    judged = rows.join(bounded(estimates), "place").withColumn("distance", distance).withColumn("kept", F.col("distance") <= limit)
    rest = found.where("base_failed").withColumn("distance", F.lit(None).cast("double")).withColumn("kept", F.lit(False))
    return rest.unionByName(judged.select(rest.columns))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all quality rules."""
    judged = verdicts(materialized(document_statistics(docs, id_col, text)))
    return only(docs, materialized(judged.where("not kept").select("doc_id", "text_key").distinct()), id_col, text, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its statistics and whether it passes the quality rules."""
    found = materialized(document_statistics(spark.read.parquet(f"{folder}/documents.parquet")))
    return verdicts(found).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
