"""Business analytics implemented as DataFrame transformations.

`facts` may be the stored fact table or the result of `star.facts.revenue_facts`. `stakes` comes
from `star.facts.market_stakes`; a stake is one company's revenue in one activity and year.
Amounts are returned as exact decimals.
"""
