"""Predefined queries over a data folder, each with the signature ``(spark, data_dir)``.

A query that runs a job writes the job's outputs to a new folder under ``spark.checkpoint.dir`` and
returns the written data or its most relevant columns. To choose the output folder, call the job in
``skyheft.plans`` or ``skyheft.streaming`` directly.
"""
