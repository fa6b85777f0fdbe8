"""supplylint: validation and consolidation of supply-chain workbook submissions on Spark.

Customer accounts upload workbooks of ten sheets (partners, part sourcing, bills of
materials, products, executional details, sites, product-site and part-site maps,
contacts and site-to-site links).  The library ingests the landed sheet files, checks
every row against the rules of its sheet and of the sheets it refers to, and
consolidates the results, all as lazy DataFrame plans that scale with the number of
submissions and rows.
"""

__version__ = "0.1.0"
