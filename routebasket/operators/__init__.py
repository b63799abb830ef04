"""Business logic, implemented as DataFrame transformations.

Within one company, a customer is identified by the numeric ``customer_code``, which shuffles and sorts
faster than the string key ``customer_id``. The string key is added when a job produces its output.
"""
