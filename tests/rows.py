"""Small helpers for building test rows."""

ENTITIES_DDL = "map<string,struct<S:string,L:array<struct<S:string>>>>"


def lst(*items):
    """An entity holding a list of strings."""
    return {"S": None, "L": [{"S": i} for i in items]}


def scalar(text):
    """An entity holding one string."""
    return {"S": text, "L": None}
