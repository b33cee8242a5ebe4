"""Graph operators implemented as DataFrame transformations.

The operators share four schemas:

* raw rows ``(src, dst)``: directed, and may contain duplicates, self-loops and null endpoints;
* edges ``(src, dst, weight)``: one row per unordered pair, ``src <= dst``, positive weight;
* vertices ``(id)``;
* an assignment ``(id, community)``: one row per id.
"""
