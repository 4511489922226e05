"""Objects that overlap in one camera picture, found without comparing every pair of a frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.quality import dedupe_facts
from sightline.sources.tables import bounded_broadcast

CELL = 64.0  # pixels
CELLS = 32  # per axis; what lies beyond the last one counts to it


def _cell(at: Column) -> Column:
    """The grid cell of a coordinate. It never falls as the coordinate grows, so cells keep the order of edges."""
    return F.floor(F.least(F.greatest(at / CELL, F.lit(0.0)), F.lit(CELLS - 1.0))).cast("int")


def _boxes(facts: DataFrame, classes: DataFrame, category: str) -> DataFrame:
    """The boxes of one category, each once per grid cell that it reaches."""
    usable = F.lit(True)
    for column in ("bbox_x", "bbox_y", "bbox_w", "bbox_h"):
        usable &= F.col(column).isNotNull() & ~F.isnan(column)
    wanted = bounded_broadcast(classes.where(F.col("category") == category).select("class_id", "class_name"))
    edges = {
        "left": F.col("bbox_x"),
        "right": F.col("bbox_x") + F.col("bbox_w"),
        "top": F.col("bbox_y"),
        "bottom": F.col("bbox_y") + F.col("bbox_h"),
    }
    once = dedupe_facts(facts.where(usable).join(wanted, "class_id", "left_semi")).join(wanted, "class_id").withColumns(edges)
    solid = once.where("right > left AND bottom > top")
    columns = F.explode(F.sequence(_cell(F.col("left")), _cell(F.col("right"))))
    rows = F.explode(F.sequence(_cell(F.col("top")), _cell(F.col("bottom"))))
    return solid.withColumn("cell_x", columns).withColumn("cell_y", rows)


def people_near_vehicles(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Each person and vehicle whose boxes overlap in one frame, with the share of the person that is covered.

    Repeated facts count once; facts with an incomplete box are left out; boxes that only touch
    do not overlap. People and vehicles meet per cell of a grid over the picture, and a pair counts
    in the cell where its overlap begins, so a frame with very many boxes is spread over
    tasks and only neighbours are compared.
    """
    person = _boxes(facts, classes, "human").alias("p")
    vehicle = _boxes(facts, classes, "vehicle").alias("v")
    left, top = F.greatest("p.left", "v.left"), F.greatest("p.top", "v.top")
    width, height = F.least("p.right", "v.right") - left, F.least("p.bottom", "v.bottom") - top
    same_cell = F.expr("p.frame_id = v.frame_id AND p.cell_x = v.cell_x AND p.cell_y = v.cell_y")
    begins_here = (F.col("p.cell_x") == _cell(left)) & (F.col("p.cell_y") == _cell(top))
    return person.join(vehicle, same_cell & begins_here & (width > 0) & (height > 0)).select(
        F.col("p.detection_id").alias("person_id"),
        F.col("v.detection_id").alias("vehicle_id"),
        "p.frame_id",
        "p.source_id",
        "p.detected_at",
        F.col("v.class_name").alias("vehicle"),
        F.try_divide(width * height, F.col("p.bbox_w") * F.col("p.bbox_h")).alias("covered"),
    )
