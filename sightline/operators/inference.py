"""Running a detector on the executors.

A detector is built by a picklable *factory*: a zero-argument callable that
returns ``model(images) -> list of boxes per image``, where ``images`` is a
list of ``height x width x 3`` uint8 RGB arrays and each box is
``(x1, y1, x2, y2, confidence, class_idx)`` in pixels. The factory runs once
per Python worker (the model is cached there), never on the Spark driver.

:func:`detect_objects` decodes each frame's image inside the task, calls the
model per frame and times only the model call. A frame whose image cannot
be decoded gets NULL boxes and an ``error``; a model failure on one frame is
reported on that frame and the task goes on.

Decoded pixels stay inside the task: only boxes and timings leave it, so no
1.2 MB frame is ever shuffled or cached. Keep input batches small with
``spark.sql.execution.arrow.maxRecordsPerBatch`` when frames are large.
"""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.imagecodec import ImageDecodeError, decode_rgb
from sightline.operators.frames import clean_base64

DETECTION_COLUMNS = (
    "boxes array<struct<x1:double,y1:double,x2:double,y2:double,confidence:double,class_idx:int>>, "
    "latency_ms double, error string, model_name string"
)

_MODELS: dict = {}


def _model_for(factory, digest: str):
    """This worker's model of the factory whose pickled form has ``digest``."""
    if digest not in _MODELS:
        _MODELS[digest] = factory()
    return _MODELS[digest]


def _run(model, payload):
    if payload is None:
        return None, None, "cannot decode image"
    try:
        width, height, rgb = decode_rgb(bytes(payload))
    except ImageDecodeError:
        return None, None, "cannot decode image"
    pixels = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width, 3)
    start = time.perf_counter()
    try:
        found = model([pixels])[0]
    except Exception as exc:
        return None, None, f"detector failed: {type(exc).__name__}: {exc}"
    latency = (time.perf_counter() - start) * 1000.0
    boxes = [
        {"x1": float(b[0]), "y1": float(b[1]), "x2": float(b[2]), "y2": float(b[3]),
         "confidence": float(b[4]), "class_idx": int(b[5])}
        for b in found
    ]
    return boxes, latency, None


def detect_objects(frames: DataFrame, factory, key_columns: list[str], image_column: str = "image_b64") -> DataFrame:
    """Run the factory's model on every frame; adds boxes, latency_ms, error, model_name.

    ``frames`` holds ``key_columns`` and a base64 image column (line breaks
    allowed). Only those columns enter the Python worker.
    """
    payload = F.try_to_binary(clean_base64(F.col(image_column)), F.lit("base64"))
    slim = frames.select(*key_columns, payload.alias("_payload"))
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema.fields if f.name in key_columns)
    name = getattr(factory, "name", type(factory).__name__)

    digest = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()

    def run_batches(batches):
        model = _model_for(factory, digest)
        for batch in batches:
            results = [_run(model, p) for p in batch["_payload"]]
            out = batch[key_columns].copy()
            out["boxes"] = [r[0] for r in results]
            out["latency_ms"] = pd.array([r[1] for r in results], dtype="Float64")
            out["error"] = [r[2] for r in results]
            out["model_name"] = name
            yield out

    return slim.mapInPandas(run_batches, f"{key_schema}, {DETECTION_COLUMNS}")


class BrightRegionDetector:
    """A small deterministic detector, for pipelines without a trained model.

    It splits the frame into a grid of cells and reports each cell whose
    mean brightness is above a threshold as one box, scored by that
    brightness and classed by its dominant colour channel (0 red, 1 green,
    2 blue). Useful to exercise and time the pipeline; it detects no objects.
    """

    name = "bright-region-grid"

    def __init__(self, grid: int = 4, threshold: float = 0.35):
        self.grid = grid
        self.threshold = threshold

    def __call__(self):
        return self._detect

    def _detect(self, images):
        results = []
        for pixels in images:
            height, width, _ = pixels.shape
            rows = np.linspace(0, height, self.grid + 1).astype(int)
            cols = np.linspace(0, width, self.grid + 1).astype(int)
            boxes = []
            for i in range(self.grid):
                for j in range(self.grid):
                    cell = pixels[rows[i]:rows[i + 1], cols[j]:cols[j + 1]].astype(np.float64)
                    if cell.size == 0:
                        continue
                    score = float(cell.mean() / 255.0)
                    if score >= self.threshold:
                        channel = int(np.argmax(cell.reshape(-1, 3).mean(axis=0)))
                        boxes.append((cols[j], rows[i], cols[j + 1], rows[i + 1], round(score, 4), channel))
            results.append(boxes)
        return results
