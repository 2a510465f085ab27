"""bagspark: multiple-instance learning on whole-slide images, written as Spark jobs.

A slide is cut into tiles, every tile becomes a feature vector, and the vectors of one
slide form a *bag* that carries the slide's label. The package turns each step of that
workflow into DataFrame operators:

* ``sources``   readers and writers: annotations, file listings, stores, predictions.
* ``functions`` column expressions shared by operators (parsing, hashing, argmax).
* ``operators`` DataFrame-to-DataFrame building blocks: annotations, splits, slides,
  tiles, bags, scoring, metrics, training histories, experiments and imaging kernels.
* ``plans``     named jobs over a project root of Parquet tables, one per workflow step.
* ``streaming`` incremental reruns: work out what is already stored and skip it.
"""

__version__ = "0.1.0"
