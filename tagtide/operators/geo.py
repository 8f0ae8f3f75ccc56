"""Event coordinates and spatial joins against bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tagtide.operators.events import EVENT, json_objects, latest_events, platform_tags
from tagtide.operators.grouping import top_n_per_group

# Grid cell sizes in degrees for the spatial join, finest first. The last is large enough for any bounding box.
CELL_SIZES = (0.125, 0.5, 2.0, 8.0, 32.0, 128.0, 512.0)


def event_point() -> Column:
    """Extract an event's ``(lon, lat)``, or null unless its coordinates are exactly two numbers in valid range."""
    coords = EVENT["coordinates.coordinates"]
    lon, lat = coords[0].number(), coords[1].number()
    in_bounds = (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    return when(
        size(coords.elements()) == 2,
        when(in_bounds, struct(lon.alias("lon"), lat.alias("lat"))),
    )


def join_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``area_id`` and ``area_name`` of every bounding box containing a row's ``lon`` and ``lat``, edges included.

    Each box is indexed by the cells it overlaps (at most four) on the grid matching its size. Each
    point is mapped to its cell on every grid, so this is an equi-join for any number of areas.
    """
    cell_size = col("cell_size")
    extent = expr("greatest(east - west, north - south)")
    cell_sizes = lit(list(CELL_SIZES))
    area_cells = (
        _normalize_bounding_boxes(areas)
        .withColumn(
            "cell_size",
            array_min(F.filter(cell_sizes, lambda candidate: candidate >= extent)),
        )
        .withColumn(
            "cell_x",
            explode(
                sequence(_cell_index("west", cell_size), _cell_index("east", cell_size))
            ),
        )
        .withColumn(
            "cell_y",
            explode(
                sequence(
                    _cell_index("south", cell_size), _cell_index("north", cell_size)
                )
            ),
        )
    )
    return (
        points.withColumn("cell_size", explode(cell_sizes))
        .withColumns(
            {
                "cell_x": _cell_index("lon", cell_size),
                "cell_y": _cell_index("lat", cell_size),
            }
        )
        .join(area_cells, ["cell_size", "cell_x", "cell_y"])
        .filter("lon between west and east and lat between south and north")
        .select("area_id", "area_name", *points.columns)
    )


def filter_within_areas(messages: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the archived messages located in each area, including redeliveries."""
    geotagged = json_objects(messages, point=event_point()).filter("point is not null")
    return join_areas(geotagged.select("msg_id", "point.*"), areas).drop("area_name")


def top_hashtags_per_area(
    messages: DataFrame, areas: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` platform-provided hashtags in each area by event count."""
    geotagged = latest_events(
        messages, point=event_point(), tags=platform_tags()
    ).filter("point is not null")
    counts = (
        join_areas(geotagged.select("tags", "point.*"), areas)
        .withColumn("hashtag", explode("tags"))
        .groupBy("area_id", "area_name", "hashtag")
        .agg(count("*").alias("n_posts"))
    )
    return top_n_per_group(
        counts, ["area_id"], [desc("n_posts"), "hashtag"], n, "tag_rank"
    )


def _normalize_bounding_boxes(areas: DataFrame) -> DataFrame:
    """Split boxes that cross the antimeridian, clip to valid coordinate ranges, and drop empty boxes."""
    split_boxes = areas.selectExpr(
        "area_id",
        "area_name",
        "south",
        "north",
        """inline(if(
            west > east,
            array(struct(west, 180D as east), struct(-180D as west, east)),
            array(struct(west, east))
        ))""",
    )
    return split_boxes.selectExpr(
        "area_id",
        "area_name",
        "greatest(west, -180) as west",
        "least(east, 180) as east",
        "greatest(south, -90) as south",
        "least(north, 90) as north",
    ).filter("west <= east and south <= north")


def _cell_index(coord_col: str, cell_size: Column) -> Column:
    return floor(col(coord_col) / cell_size)
