"""Text corpus preprocessing for language model training.

Documents are rows with a ``doc_id`` and a ``text``. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
