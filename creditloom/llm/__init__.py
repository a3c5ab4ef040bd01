"""Operators that turn web pages and raw documents into training data for language models.

The ready-made jobs are in :mod:`creditloom.llm.jobs`. Nothing else in the library depends on this
package. Unless its docstring says otherwise, every operator follows these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row gets its own result, including duplicate rows and rows with a null id.
- Operators read only their documented columns. Other columns are ignored regardless of their
  names, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
