"""Cluster touching cells that meet a population threshold into settlements."""

from pyspark.sql import DataFrame

from snowline.functions import exprs
from snowline.functions.geometry import first_vertex
from snowline.operators.components import connected_components
from snowline.operators.groups import with_group_totals
from snowline.operators.population import get_usable_cells
from snowline.operators.spatial import find_intersecting_pairs
from snowline.runtime import materialize

MIN_POPULATION = 50

_BLOCK_SIZE_M = 64000


def cluster_settlements(
    cells: DataFrame, min_population: int = MIN_POPULATION
) -> DataFrame:
    """Label each cell that meets `min_population` with its settlement's ID, totals and most populous cell.

    The settlement ID is the smallest cell ID in the connected component.
    """
    populous_cells = cells.filter(f"population >= {min_population:d}")
    usable_cells = get_usable_cells(
        populous_cells.groupBy("cell_id", "geom").agg(
            *exprs("max(population) AS population")
        )
    )

    # Deduplicate geometries to one representative cell each, so the self-join never pairs identical shapes.
    shapes = materialize(
        usable_cells.groupBy("geom").agg(*exprs("min(cell_id) AS owner"))
    )
    cell_shapes = materialize(
        usable_cells.join(shapes, "geom").selectExpr(
            "cell_id", "population", "owner", f"{first_vertex('geom')} AS place"
        )
    )
    cell_nodes = materialize(
        cell_shapes.groupBy("cell_id").agg(
            *exprs("max(population) AS population", "min(owner) AS node")
        )
    )
    additional_shapes = cell_shapes.join(cell_nodes, "cell_id").filter("node != owner")
    same_cell_edges = additional_shapes.selectExpr(
        "node AS a", "owner AS b", "place.*"
    ).distinct()

    components = connected_components(
        find_intersecting_pairs(shapes, "owner").union(same_cell_edges), _BLOCK_SIZE_M
    )
    labelled = cell_nodes.join(components, "node", "left").selectExpr(
        "cell_id", "population", "coalesce(component, node) AS settlement_id"
    )
    return with_group_totals(
        materialize(labelled),
        ["settlement_id"],
        "count(*) AS cell_count",
        "sum(population) AS settlement_population",
        "min(struct(-bigint(population), cell_id)).cell_id AS top_cell_id",
    ).select(
        "cell_id", "settlement_id", "cell_count", "settlement_population", "top_cell_id"
    )
