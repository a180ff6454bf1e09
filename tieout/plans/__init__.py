"""Job entry points. Each job reads its feeds, applies the operators, writes its reports and returns its result.

Every job takes a Spark session and ``data``: a feed directory, a ``Profile`` or a ``FeedReader``. Daily
jobs process ``day``, which defaults to the custodian's latest snapshot date. Output goes to ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``; rerunning with the same one resumes the job.
"""
