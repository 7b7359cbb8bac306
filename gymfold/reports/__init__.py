"""Reports. Each takes a session and a folder, or an open ``Database``, and changes nothing.

A report that depends on the day takes it as ``as_of``, by default today. Names are compared exactly
as stored, so case, spaces and Unicode form matter.
"""
