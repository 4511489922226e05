"""Jobs of ``(spark, root, **params)`` over a warehouse folder, built from the operators."""
