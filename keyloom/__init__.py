"""keyloom: batch and streaming jobs over line-oriented text and key/value data on Spark.

Subpackages:

* ``functions`` – column expressions (tokenizing, strict number parsing, hashing).
* ``sources``   – readers and writers (delimited lines, tagged inputs, key/value
  and key-sorted files, text folders) and the result sinks.
* ``operators`` – DataFrame operators (counts, summaries, joins, ranks, graph
  walks, nearest neighbors, naive Bayes, Bloom filters).
* ``plans``     – the named jobs that read the tables and run the operators.
* ``streaming`` – Structured Streaming versions of the jobs over landing files.
"""

__version__ = "0.1.0"
