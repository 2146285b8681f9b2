"""DataFrame-to-DataFrame transformations.

The operators share these schemas:

* *reviews*: the 24 string columns of an export
* *ratings*: ``username, asins, rating``, possibly with duplicate user-product pairs
* *catalog*: ``asins, product_name, categories``, one row per product
* *vectors*: ``username, category, n``
* *neighbors*: ``query_user, rank, username, similarity``

``asins`` is the product key. Keys are compared as exact strings, and ties go to the smaller key.
"""
