"""caseflow: customer-support text analytics on Spark.

The library turns tables and streams of support messages into clean
training data, TF-IDF features, intent and sentiment labels, a searchable
knowledge-base index, retrieved sources and drafted replies. Every step is a
function from DataFrames to DataFrames so that Catalyst plans the work and
the same code runs on a laptop or a large cluster.

Subpackages:

* ``sources``   -- reading and writing tables, CSV exports and model stores
* ``functions`` -- Column expressions shared by the operators (text rules)
* ``operators`` -- the DataFrame operators (dedupe, features, search, ...)
* ``plans``     -- whole jobs and reports over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship the package's functions to Python workers inside the task closures.

    Executors then need only PySpark, not an installed copy of this package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
