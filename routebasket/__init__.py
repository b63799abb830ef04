"""Suggested orders for route-based sales, computed with Spark.

``plans`` contains the runnable jobs. They are built from ``operators`` and ``models``
(DataFrame transformations), ``functions`` (column expressions) and ``sources`` (file I/O).
``streaming`` incrementally updates some of the same tables as new files arrive.
"""

from routebasket.settings import Model, Rules, Scope, Settings, WeightOverride
from routebasket.sources.inputs import Inputs

__all__ = ["Inputs", "Model", "Rules", "Scope", "Settings", "WeightOverride"]
