-- The discounted revenue of every distinct offer; each vendor's lowest offer stands for it.
SELECT *, price * 0.85 * quantity AS total_revenue,
       row_number() OVER (PARTITION BY vendor_id ORDER BY price NULLS FIRST, quantity NULLS FIRST)
           = 1 AS stands_for_vendor
FROM (SELECT DISTINCT l_suppkey AS vendor_id, l_extendedprice AS price, l_quantity AS quantity
      FROM lineitem WHERE l_suppkey IS NOT NULL)
