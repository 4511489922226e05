"""DataFrame -> DataFrame operators.

- ``frames``      message validation, defaults, event time, image decoding
- ``detections``  threshold, greedy suppression, labels, rounding, class keys
- ``inference``   running a detector on the executors
- ``images``      image folders to normalised frames and JSON messages
- ``keys``        dense surrogate keys without a single-task sort
- ``warehouse``   dimension lookups and registration, fact appends
- ``summary``     refresh, rebuild, reconcile and repair of the hourly summary
- ``reports``     reports over facts and the stored summary
- ``quality``     the quality gate, duplicate facts, constraint violations
"""
