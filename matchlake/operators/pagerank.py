"""PageRank on each team's network of completed passes.

Passes are first aggregated into weighted edges, leaving a typical team with a few hundred rows regardless of
match count. Each such team is ranked within one task, so all iterations cost a single shuffle. Teams with too
many edges for one task fall back to iterative joins.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from matchlake.functions.football import is_completed
from matchlake.functions.frames import sum_metrics
from matchlake.functions.numeric import null_to_zero
from matchlake.operators.passing import named_passes
from matchlake.operators.skew import split_hot_groups
from matchlake.runtime import checkpoint_to_shared_dir, iterate_with_checkpoints

_NODE_KEY = ["team", "player_name"]
_RESULT_SCHEMA = "team string, player_name string, passes_made bigint, passes_received bigint, score double"


def _rank_with_pandas(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    def compute_pagerank(team_edges: pd.DataFrame) -> pd.DataFrame:
        node_indices, names = pd.factorize(
            pd.concat([team_edges["passer"], team_edges["recipient"]])
        )
        passer, recipient = np.split(node_indices, 2)
        weight = team_edges["weight"].to_numpy()
        num_nodes = len(names)
        out_weight = np.bincount(passer, weight, num_nodes)
        in_weight = np.bincount(recipient, weight, num_nodes)
        score = np.full(num_nodes, 1 / num_nodes)
        for _ in range(iterations):
            contributions = np.bincount(
                recipient, score[passer] * weight / out_weight[passer], num_nodes
            )
            score = (1 - damping) / num_nodes + damping * (
                contributions + score[out_weight == 0].sum() / num_nodes
            )
        counts = {
            "passes_made": out_weight.astype(np.int64),
            "passes_received": in_weight.astype(np.int64),
        }
        return pd.DataFrame(
            {
                "team": team_edges["team"].iloc[0],
                "player_name": names,
                **counts,
                "score": score,
            }
        )

    return edges.groupBy("team").applyInPandas(compute_pagerank, _RESULT_SCHEMA)


def _rank_with_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    outgoing = edges.withColumnRenamed("passer", "player_name")
    incoming = edges.withColumnRenamed("recipient", "player_name")
    weight = col("weight")
    nodes = checkpoint_to_shared_dir(
        sum_metrics(
            _NODE_KEY,
            [
                (outgoing, {"passes_made": weight}),
                (incoming, {"passes_received": weight}),
            ],
        )
    )

    def add_residual(scores: DataFrame) -> DataFrame:
        """Distribute the teleport and dangling-node mass uniformly so that each team's scores sum to 1."""
        residual = scores.groupBy("team").agg(
            ((1 - F.sum("score")) / count("*")).alias("rest")
        )
        return (
            scores.join(residual, "team")
            .withColumn("score", col("score") + col("rest"))
            .drop("rest")
        )

    def propagate(scores: DataFrame) -> DataFrame:
        contributions = (
            outgoing.join(add_residual(scores), _NODE_KEY)
            .groupBy("team", col("recipient").alias("player_name"))
            .agg(
                F.sum(damping * col("score") * weight / col("passes_made")).alias(
                    "score"
                )
            )
        )
        return nodes.join(contributions, _NODE_KEY, "left").withColumn(
            "score", null_to_zero("score")
        )

    return add_residual(
        iterate_with_checkpoints(
            propagate, nodes.withColumn("score", lit(0.0)), iterations, save_every=1
        )
    )


def pass_network_rank(
    passes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each player name in its team's pass network. Each team's scores sum to 1."""
    completed = named_passes(passes).where(is_completed())
    edges = checkpoint_to_shared_dir(
        completed.groupBy("team", "passer", "recipient").agg(count("*").alias("weight"))
    )
    ordinary, hot = split_hot_groups(edges, ["team"])
    ranks = _rank_with_pandas(ordinary, iterations, damping)
    return (
        ranks
        if hot is None
        else ranks.unionByName(
            _rank_with_joins(checkpoint_to_shared_dir(hot), iterations, damping)
        )
    )
