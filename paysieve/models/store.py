"""Model persistence in Parquet, so any tool can inspect a model and loading one executes no code.

An ensemble is stored as one table with a row per node. A network is stored as two: ``units``, with a row per
unit, and ``inputs``, with each input's position and scaling. A table may hold several models under different names.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models.networks import ACTIVATIONS, DenseNetwork
from paysieve.models.trees import TreeEnsemble
from paysieve.runtime import TooLargeError, collect_small, run_concurrently
from paysieve.schema import INPUTS
from paysieve.sources import files

MAX_TREE_NODES = 1_000_000
MAX_NETWORK_UNITS = 10_000

NODES_DDL = (
    "node_id BIGINT, model_name STRING, tree_no INT, node_depth INT, is_leaf BOOLEAN, feature_name STRING, "
    "threshold DOUBLE, missing_left BOOLEAN, left_id BIGINT, right_id BIGINT, node_value DOUBLE"
)
UNITS_DDL = "model_name STRING, layer_no INT, unit_no INT, activation STRING, bias DOUBLE, weights ARRAY<DOUBLE>"
SCALING_DDL = "feature_name STRING, input_no INT, center DOUBLE, spread DOUBLE"


class InvalidModelError(ValueError):
    """Raised when the tables do not contain exactly one complete model."""


def _collect_with_limit(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    table = rows.coalesce(1).limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"Expected at most {max_rows} {description}.")
    return table


def _write_parquet(spark: SparkSession, columns: dict, ddl: str, location: str) -> None:
    spark.createDataFrame(pa.table(columns), ddl).coalesce(1).write.mode(
        "overwrite"
    ).parquet(location)


def ensembles_from_nodes(nodes: DataFrame) -> dict[str, TreeEnsemble]:
    """Build every ensemble in a node table, keyed by model name."""
    table = _collect_with_limit(nodes, MAX_TREE_NODES, "tree nodes")
    names = sorted(table["model_name"].unique().to_pylist())
    return {
        name: _assemble_ensemble(name, table.filter(pc.field("model_name") == name))
        for name in names
    }


def _assemble_ensemble(name: str, nodes: pa.Table) -> TreeEnsemble:
    nodes = nodes.sort_by(
        [(column, "ascending") for column in ("tree_no", "node_depth", "node_id")]
    )
    node_id, tree_no, depth, is_leaf = (
        nodes[c].to_numpy() for c in ("node_id", "tree_no", "node_depth", "is_leaf")
    )
    split_features = nodes["feature_name"].filter(~is_leaf).unique().to_pylist()
    inputs = (*INPUTS, *sorted(set(split_features) - set(INPUTS)))

    def lookup_indices(column: str, value_set) -> np.ndarray:
        return pc.index_in(nodes[column], pa.array(value_set)).fill_null(-1).to_numpy()

    left = lookup_indices("left_id", node_id)
    right = lookup_indices("right_id", node_id)
    parents = np.tile(np.flatnonzero(~is_leaf), 2)
    children = np.r_[left[~is_leaf], right[~is_leaf]]
    is_valid = (
        np.array_equal(np.sort(children), np.flatnonzero(depth != 0))
        and np.array_equal(depth[children], depth[parents] + 1)
        and np.array_equal(tree_no[children], tree_no[parents])
        and np.array_equal(tree_no[depth == 0], np.unique(tree_no))
    )
    if not is_valid:
        raise InvalidModelError(f"The nodes of {name!r} do not form whole trees.")
    feature = np.where(is_leaf, -1, lookup_indices("feature_name", inputs))
    threshold, missing_left, value = (
        nodes[c].to_numpy() for c in ("threshold", "missing_left", "node_value")
    )
    return TreeEnsemble(
        name,
        inputs,
        node_id,
        tree_no,
        depth,
        feature,
        threshold,
        missing_left,
        left,
        right,
        value,
    )


def load_ensemble(
    spark: SparkSession, location: str, name: str | None = None
) -> TreeEnsemble:
    """Load a saved ensemble. ``name`` is needed only if the location holds several."""
    nodes = spark.read.schema(NODES_DDL).parquet(location)
    ensembles = ensembles_from_nodes(
        nodes if name is None else nodes.filter(F.col("model_name") == name)
    )
    if len(ensembles) != 1:
        raise InvalidModelError(
            f"Expected {name or 'one ensemble'} at {location}, found {list(ensembles)}."
        )
    return next(iter(ensembles.values()))


def save_ensemble(spark: SparkSession, model: TreeEnsemble, location: str) -> None:
    columns = {
        "node_id": model.node_id,
        "model_name": pa.repeat(model.name, len(model.node_id)),
        "tree_no": model.tree_no,
        "node_depth": model.depth,
        "is_leaf": model.feature < 0,
        "feature_name": pa.array(["", *model.inputs]).take(model.feature + 1),
        "threshold": model.threshold,
        "missing_left": model.missing_left,
        "left_id": model.node_id[model.left],
        "right_id": model.node_id[model.right],
        "node_value": model.value,
    }
    _write_parquet(spark, columns, NODES_DDL, location)


def network_from_tables(units: DataFrame, scaling: DataFrame) -> DenseNetwork:
    """Build a network from its units and each input's ``feature_name``, ``input_no``, ``center`` and ``spread``."""
    table = _collect_with_limit(units, MAX_NETWORK_UNITS, "network units")
    table = table.sort_by([("layer_no", "ascending"), ("unit_no", "ascending")])
    inputs = sorted(
        collect_small(scaling, MAX_NETWORK_UNITS, "network inputs"),
        key=lambda row: row.input_no,
    )
    names = table["model_name"].unique().to_pylist()
    if len(names) != 1:
        raise InvalidModelError(f"Expected one network, found {names}.")

    widths = [len(inputs)]
    activations = []
    parameters = []
    for layer_no in table["layer_no"].unique():
        layer = table.filter(pc.field("layer_no") == layer_no)
        activation, *extra_activations = layer["activation"].unique().to_pylist()
        fan_in = pc.list_value_length(layer["weights"]).unique().to_pylist()
        if extra_activations or activation not in ACTIVATIONS or fan_in != widths[-1:]:
            raise InvalidModelError(
                f"Layer {layer_no} of {names[0]!r} does not fit the layer before it."
            )
        widths.append(layer.num_rows)
        activations.append(activation)
        parameters += [
            pc.list_flatten(layer["weights"]).to_numpy(),
            layer["bias"].to_numpy(),
        ]
    return DenseNetwork(
        name=names[0],
        inputs=tuple(row.feature_name for row in inputs),
        center=np.array([row.center for row in inputs]),
        spread=np.array([row.spread for row in inputs]),
        widths=tuple(widths[1:]),
        activations=tuple(activations),
        parameters=np.concatenate(parameters).astype(np.float64),
    )


def load_network(spark: SparkSession, location: str) -> DenseNetwork:
    return network_from_tables(
        spark.read.schema(UNITS_DDL).parquet(f"{location}/units"),
        spark.read.schema(SCALING_DDL).parquet(f"{location}/inputs"),
    )


def save_network(spark: SparkSession, model: DenseNetwork, location: str) -> None:
    """Save a network together with the input scaling that its weights depend on."""
    layers = model.layers(model.parameters.astype(np.float64))
    units = {
        "model_name": pa.repeat(model.name, sum(model.widths)),
        "layer_no": np.repeat(np.arange(len(layers)) + 1, model.widths),
        "unit_no": np.concatenate([np.arange(width) + 1 for width in model.widths]),
        "activation": np.repeat(model.activations, model.widths),
        "bias": np.concatenate([biases for _, biases in layers]),
        "weights": [unit for weights, _ in layers for unit in weights],
    }
    scaling = {
        "feature_name": list(model.inputs),
        "input_no": np.arange(len(model.inputs)) + 1,
        "center": model.center,
        "spread": model.spread,
    }
    run_concurrently(
        spark,
        [
            lambda: _write_parquet(spark, units, UNITS_DDL, f"{location}/units"),
            lambda: _write_parquet(spark, scaling, SCALING_DDL, f"{location}/inputs"),
        ],
    )


def load_model(spark: SparkSession, location: str) -> TreeEnsemble | DenseNetwork:
    """Load a saved ensemble or network. ``location#name`` selects one ensemble from a table that holds several."""
    location, _, name = location.partition("#")
    if files.exists(spark, f"{location}/units"):
        return load_network(spark, location)
    return load_ensemble(spark, location, name or None)
