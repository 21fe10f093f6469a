"""DataFrame-to-DataFrame transformations.

An argument named `raw` holds the twelve order columns as ingested. One named `orders` holds
cleaned orders, from `cleaning.clean_orders` or from a data lake. A sale is a cleaned order with
the status COMPLETED. Rows are not deduplicated unless an operator says otherwise.
"""
