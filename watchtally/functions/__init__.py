"""Column expressions and small vectorized kernels shared by the operators."""

from pyspark import cloudpickle

from watchtally.functions import avro, json_bodies, tiles

# Pickle the kernel modules by value so executors don't need this package installed.
for kernels in (avro, json_bodies, tiles):
    cloudpickle.register_pickle_by_value(kernels)
