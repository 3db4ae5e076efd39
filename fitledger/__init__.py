"""fitledger: Spark jobs for a business that sells prepaid packages of booked training sessions.

Reports on revenue and discounts with exact decimal money, summaries of
sessions by type, place and trainer, client histories, data-quality checks
over the declared keys and references, snapshot-based deletes and appends,
seeded dataset generation, streaming versions of the revenue reports and a few
learned scores.  Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
