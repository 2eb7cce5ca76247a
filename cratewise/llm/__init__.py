"""Operators that prepare text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this subpackage. Its Python functions are shipped to the
executors by value, so workers need pandas, PyArrow and the tokenizer libraries but not this
package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
