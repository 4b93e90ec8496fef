"""Make this package's functions usable in the Python workers of every executor.

Steps that run Python on the executors pickle functions of this package. They are
pickled by value, so the package need not be installed there, whatever the storage.
"""

from __future__ import annotations

from pyspark import cloudpickle


def ship_package() -> None:
    """Pickle this package's functions by value from now on."""
    import primeledger

    cloudpickle.register_pickle_by_value(primeledger)
