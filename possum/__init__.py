"""possum: point-of-sale analytics on Spark.

Cleans raw sales and line-item exports, converts sale instants to store-local
time, keeps a star schema current through keyed upserts and answers store
manager reports (net sales, week over week, baskets, discounts, void and
refund spikes, movers, hourly activity) as lazy DataFrame plans.
"""

__version__ = "0.1.0"
