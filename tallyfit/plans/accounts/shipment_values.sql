-- Five statistics of the value of order lines per return flag.
SELECT l_returnflag AS return_flag, count(x) AS n, avg(x) AS mean_value,
       stddev_samp(x) AS std_sample, min(x) AS min_value, max(x) AS max_value
FROM (SELECT l_returnflag, @finite(l_extendedprice) AS x FROM lineitem)
WHERE l_returnflag IS NOT NULL
GROUP BY l_returnflag
