"""Chat transcripts in canonical form, with speaker roles recovered by a hidden Markov model.

Transcripts name their speakers in many ways, or not at all. The hidden states
are the roles; what is seen of a turn is its marker (a role column or a prefix
such as ``User:``) and features of its text. Start, transition and emission
probabilities are counted over all turns with a known marker. Viterbi decoding then
finds the likeliest roles of each whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_workspace

ROLES = ("system", "user", "assistant")
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "me", "customer", "prompter"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "gpt", "model", "agent"),
}
# A marker is right nearly always; this is the share of turns with a wrong one.
WRONG_MARKER = 0.02
# Conversations with more turns are decoded piece by piece.
PIECE_TURNS = 10_000
# What tells the turns of all conversations apart.
KEY = ("conv_id", "turn", "marker", "digest")
_PREFIX = r"^\s*(?:<\|?|\[|#{1,4}\s*|\*\*)?([A-Za-z]{1,12})(?:\|?>|\]|\*\*)?\s*(?::|\n)\s*"


def _named_role(name: Column) -> Column:
    clean = F.lower(F.trim(name))
    role = F.lit(None).cast("string")
    for known, names in MARKERS.items():
        role = F.when(clean.isin(*names), known).otherwise(role)
    return role


def observed_turns(turns: DataFrame) -> DataFrame:
    """Order, marker and features of every turn, with the marker taken off its text."""
    text = F.coalesce("text", F.lit(""))
    prefix = _named_role(F.regexp_extract(text, _PREFIX, 1))
    body = F.trim(F.when(prefix.isNotNull(), F.regexp_replace(text, _PREFIX, "")).otherwise(text))
    length = F.least(F.floor(F.log2(F.length(body) + 1) / 2), F.lit(7)).cast("int")
    asks = F.when(body.rlike(r"\?\s*$"), 1).otherwise(0)
    structured = F.when(body.rlike(r"\n"), 1).otherwise(0)
    return turns.select(
        "conv_id",
        "turn",
        F.coalesce(_named_role(F.col("role")), prefix).alias("marker"),
        F.xxhash64(body).alias("digest"),
        (length * 4 + asks * 2 + structured).alias("features"),
        body.alias("body"),
    )


def learn(placed: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of the first role, of the next role, and of features by role."""
    counts = placed.groupBy("marker", "before", (F.col("place") == 1).alias("first"), "features").count().toPandas()
    start, step, shape = np.ones(3), np.ones((3, 3)), np.ones((3, 32))
    number = {role: k for k, role in enumerate(ROLES)}
    for row in counts.itertuples():
        if row.marker in number:
            role = number[row.marker]
            shape[role, int(row.features)] += row.count
            if row.first:
                start[role] += row.count
            elif row.before in number:
                step[number[row.before], role] += row.count
    return np.log(start / start.sum()), np.log(step / step.sum(1, keepdims=True)), np.log(shape / shape.sum(1, keepdims=True))


def emissions(marker: pd.Series, features: pd.Series, shape: np.ndarray) -> np.ndarray:
    """Log-probability of what is seen of each turn, by role."""
    seen = shape[:, features.to_numpy(int)].T.copy()
    for k, role in enumerate(ROLES):
        hit = (marker == role).to_numpy(bool)
        seen[hit] += np.log(WRONG_MARKER / 2)
        seen[hit, k] += np.log(1 - WRONG_MARKER) - np.log(WRONG_MARKER / 2)
    return seen


def best_paths(seen: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi from every role of the first turn: scores by first and last role, and the way back."""
    score = np.full((3, 3), -np.inf)
    np.fill_diagonal(score, seen[0])
    back = np.zeros((len(seen), 3, 3), np.int8)
    for k in range(1, len(seen)):
        ways = score[:, :, None] + step[None]
        back[k] = ways.argmax(1)
        score = ways.max(1) + seen[k]
    return score, back


def in_order(observed: DataFrame, folder: str) -> DataFrame:
    """Distinct turns, without their texts, with ``place``, the marker ``before`` and the ``total`` of turns.

    The turns of all conversations are sorted together, so a very long
    conversation spreads over many tasks. Its parts are then put in line by
    their sizes; there are no more such parts than twice the tasks of the sort.
    """
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("marker").asc(), F.col("digest").asc()]
    distinct = observed.select(*KEY, "features").distinct()
    distinct.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    # The upper bits of ``at`` number the tasks of the sort.
    turns = observed.sparkSession.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("at", 33))

    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.max_by("marker", "at").alias("last"))
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("part")
    cut = (
        parts.withColumn("parts", F.count("*").over(whole))
        .withColumn("all", F.sum("n").over(whole))
        .withColumn("earlier", F.sum("n").over(so_far) - F.col("n"))
        .withColumn("last_before", F.lag("last").over(so_far))
        .where("parts > 1")
        .select(F.col("conv_id").alias("cut_id"), F.col("part").alias("cut_part"), "all", "earlier", "last_before")
    )
    own = Window.partitionBy("conv_id", "part")
    placed = turns.select(
        *KEY,
        "features",
        "part",
        F.row_number().over(own.orderBy("at")).alias("row"),
        F.lag("marker").over(own.orderBy("at")).alias("marker_before"),
        F.count("*").over(own).alias("rows"),
    ).join(F.broadcast(cut), F.expr("conv_id <=> cut_id and part = cut_part"), "left")
    placed.select(
        *KEY,
        "features",
        (F.col("row") + F.coalesce("earlier", F.lit(0))).alias("place"),
        F.when(F.col("row") == 1, F.col("last_before")).otherwise(F.col("marker_before")).alias("before"),
        F.coalesce("all", "rows").alias("total"),
    ).write.parquet(f"{folder}/placed")
    return observed.sparkSession.read.parquet(f"{folder}/placed")


def likeliest_roles(place: np.ndarray, seen: np.ndarray, start: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Viterbi over many whole conversations at once: the role number of each turn.

    ``place`` counts the turns of each conversation from 1; ``seen`` has their emissions.
    """
    firsts = np.flatnonzero(place == 1)
    lengths = np.diff(np.append(firsts, len(place)))
    longest_first = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[longest_first], lengths[longest_first]
    # How many conversations have a turn 0, 1, 2, ...
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    score = start + seen[firsts]
    back = np.zeros((len(place), 3), np.int8)
    for k, n in enumerate(running[1:], start=1):
        ways = score[:n, :, None] + step
        back[firsts[:n] + k] = ways.argmax(1)
        score[:n] = ways.max(1) + seen[firsts[:n] + k]
    roles, role = np.zeros(len(place), np.int8), score.argmax(1)
    for k in range(len(running) - 1, -1, -1):
        at = firsts[: running[k]] + k
        roles[at] = role[: running[k]]
        role[: running[k]] = back[at, roles[at]]
    return roles


def decode_whole(placed: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Roles of the turns of conversations that fit into memory, many at a time."""
    start, step, shape = model

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        roles = likeliest_roles(rows["place"].to_numpy(), emissions(rows["marker"], rows["features"], shape), start, step)
        return rows[[*KEY, "place"]].assign(role=np.array(ROLES, object)[roles])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            # The last conversation may go on in the next batch.
            firsts = np.flatnonzero(frame["place"].to_numpy() == 1)
            if len(firsts) > 1:
                yield solve(frame.iloc[: firsts[-1]])
                frame = frame.iloc[firsts[-1] :]
            held = frame
        if held is not None and len(held):
            yield solve(held)

    return placed.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(run, _roles_schema(placed))


def decode_pieces(placed: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], piece_turns: int) -> DataFrame:
    """Roles of the turns of long conversations: pieces are decoded apart and joined at their best ends."""
    start, step, shape = model
    placed = placed.withColumn("piece", F.floor((F.col("place") - 1) / piece_turns))

    def ends(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        score, _ = best_paths(emissions(rows["marker"], rows["features"], shape), step)
        return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "piece": rows["piece"].iloc[:1], "scores": [score.ravel()]})

    def join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        """The first and last role of every piece on the best path through all of them."""
        rows = rows.sort_values("piece")
        scores = np.stack(rows["scores"]).reshape(-1, 3, 3)
        total, ways = start[:, None] + scores[0], []
        best, enter = total.max(0), [total.argmax(0)]
        for score in scores[1:]:
            into = best[:, None] + step
            ways.append(into.argmax(0))
            total = into.max(0)[:, None] + score
            best = total.max(0)
            enter.append(total.argmax(0))
        last = int(best.argmax())
        firsts, lasts = [], []
        for k in range(len(scores) - 1, -1, -1):
            lasts.append(last)
            firsts.append(int(enter[k][last]))
            last = int(ways[k - 1][firsts[-1]]) if k else 0
        return pd.DataFrame({"conv_id": rows["conv_id"], "piece": rows["piece"], "first": firsts[::-1], "last": lasts[::-1]})

    def decode(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place").reset_index(drop=True)
        _, back = best_paths(emissions(rows["marker"], rows["features"], shape), step)
        first, role = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        path = [role]
        for k in range(len(rows) - 1, 0, -1):
            role = int(back[k, first, role])
            path.append(role)
        return rows[[*KEY, "place"]].assign(role=[ROLES[r] for r in path[::-1]])

    seen = placed.select("conv_id", "piece", "place", "marker", "features")
    scores = seen.groupBy("conv_id", "piece").applyInPandas(ends, "conv_id long, piece long, scores array<double>")
    chosen = scores.groupBy("conv_id").applyInPandas(join_pieces, "conv_id long, piece long, first int, last int")
    ready = placed.alias("p").join(chosen.alias("c"), F.expr("p.conv_id <=> c.conv_id and p.piece = c.piece")).select("p.*", "first", "last")
    return ready.groupBy("conv_id", "piece").applyInPandas(decode, _roles_schema(placed))


def _roles_schema(placed: DataFrame) -> T.StructType:
    return T.StructType([*(placed.schema[name] for name in (*KEY, "place")), T.StructField("role", T.StringType())])


def recover_roles(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Every turn with its place, its recovered role and its canonical rendering.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, turn, place (1, 2, ... within the conversation), role,
    text without its speaker marker, and rendered. Turns are ordered by turn
    (nulls last), then by marker and a hash of the text, so different turns
    with one number have a defined order. All rows are kept; repeated rows are
    one turn and share its place and role. Turns without conv_id form one
    conversation, a null text an empty turn. Conversations of any length are
    decoded whole, those of more than ``piece_turns`` turns in pieces.
    """
    observed = observed_turns(turns)
    placed = in_order(observed, new_workspace(turns.sparkSession, "chat-format"))
    model = learn(placed)
    short = F.col("total") <= piece_turns
    roles = decode_whole(placed.where(short), model)
    if not placed.where(~short).isEmpty():
        roles = roles.union(decode_pieces(placed.where(~short), model, piece_turns))
    same = F.expr(" and ".join(f"t.{name} <=> r.{name}" for name in KEY))
    return observed.alias("t").join(roles.alias("r"), same).select(
        "t.conv_id", "t.turn", "r.place", "r.role", F.col("t.body").alias("text"), render(F.col("r.role"), F.col("t.body")).alias("rendered")
    )


def render(role: Column, text: Column) -> Column:
    """One turn in canonical form; marks inside the text are broken up, so none can be forged."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.regexp_replace(text, r"<\|", "< |"), F.lit("\n<|end|>\n"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical turns of the ``conversations`` table."""
    return recover_roles(spark.read.parquet(f"{data_dir}/conversations.parquet"))
