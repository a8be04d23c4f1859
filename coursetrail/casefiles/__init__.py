"""Export audits as named case files: two Excel workbooks and a Word summary per folder.

An Office file is a ZIP archive of XML members. Column expressions render each row as a *fragment*
of one member, with the columns ``path, member, position, xml``. Spark sorts the fragments, so
tasks only need to stream them into the archives.
"""
