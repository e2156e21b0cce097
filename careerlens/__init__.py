"""careerlens: link programmes of study to occupations and report what they require and pay.

The library is a set of Spark DataFrame functions.  ``operators``, ``functions``
and ``sources`` are general table tools; ``plans`` composes them into the
study's data products (occupation requirements, the programme master table,
major profiles, translated reports); ``streaming`` keeps a latest-ratings
table current from arriving files; ``queries`` exposes every product as a
function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
