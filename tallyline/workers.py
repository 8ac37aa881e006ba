"""Ship the modules that run inside Python workers to executors."""

from types import ModuleType

from pyspark import cloudpickle


def register_modules_by_value(*modules: ModuleType) -> None:
    """Register modules to be pickled by value with each task, so executors need no installed copy.

    The modules may import each other, the standard library, NumPy and PyArrow.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
