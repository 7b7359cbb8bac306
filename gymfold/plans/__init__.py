"""Write plans that apply the club's business rules to compute requests' changes and outcomes.

A plan evaluates its requests as a batch, with the same result as applying them sequentially in
``seq`` order. Plans don't publish their results; the batch and streaming jobs do.
"""
