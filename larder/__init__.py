"""larder: a PySpark engine for large, messy product catalogues.

Load a wide all-text product feed, number its products, clean it into 19 curated tables,
profile its quality, analyse nutrition and environmental data, predict missing nutrition
grades, and count daily changes from delta exports.
"""
