"""Road-crash analytics on Spark DataFrames.

Subpackages:

- ``sources``: typed scans of the crash tables (Parquet and positional CSV) and the CSV result sink.
- ``functions``: column expressions shared by the analyses (keyword tests, lenient parsing).
- ``operators``: reusable DataFrame building blocks (filters, rank bands, top-k, versioning,
  sketches, sampling, graph components).
- ``plans``: the analyses themselves, each a lazy function from DataFrames to a DataFrame.
- ``streaming``: Structured Streaming jobs over arriving crash rows.
- ``tuning``: session settings sized from the input volume; ``report_cli``: the batch report
  from the command line.
"""

__version__ = "0.1.0"
