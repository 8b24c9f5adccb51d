"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and packing.

Most operators take a DataFrame and add columns to it. Added columns replace input columns with the same name, and
all others pass through. Null text is treated as empty. `lakekit.llm.jobs` applies each operator to its table.
"""

from pyspark import cloudpickle

import lakekit

# Pickle the library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(lakekit)
