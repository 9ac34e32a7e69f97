"""Answer tables of questions in batch.

Each question is classified by the lookup it needs and converted to a typed request. The request's job is
resolved by name or from its thread, and the request is validated. Each distinct request is then rendered
once as a text report, and the reports are joined back to the requests.
"""
