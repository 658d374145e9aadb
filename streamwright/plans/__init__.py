"""Jobs: each function takes ``(spark, folder)``, reads the input tables under ``folder``
and returns the job's result as a DataFrame. Streaming jobs run their query to completion
into a sink under the shared checkpoint folder and return the sink read back.

Modules hold, beside a job, SQL that states its result over the same tables; the tests
compare the two.
"""
