"""statframe: exploratory and inferential statistics as lazy Spark DataFrame jobs.

Every operator takes DataFrames and returns a DataFrame. Nothing is collected
to the driver; group keys (``by``) give the same statistic per group, and a
null group key is a group of its own.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not have it
    installed to run its pandas functions."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
