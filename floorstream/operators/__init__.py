"""DataFrame transformations, independent of storage paths and shared by streaming and batch jobs.

Unless a docstring says otherwise, ``frames`` are typed but unvalidated frames with the schema
:data:`floorstream.schema.FRAME`. See :mod:`floorstream.operators.frames` for terminology.
"""
