"""tessera: loan reporting, indicator PCA and decision analytics on Spark DataFrames.

Every public function takes and returns Spark DataFrames (or a small result
object holding DataFrames) and leaves planning and execution to Spark.

Subpackages
-----------
sources     declared table schemas, readers and writers
functions   column expressions shared by the operators
operators   DataFrame-to-DataFrame building blocks (loans, indicators, PCA,
            decision processes, episodes, ordered scans)
plans       whole jobs and named queries taking ``(spark, data_dir)``
streaming   Structured Streaming jobs over frame and step logs
"""

__version__ = "0.1.0"
