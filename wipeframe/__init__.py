"""wipeframe: device-erasure export reports as Spark tables and files.

``sources`` reads the input tables and parses the XML export documents,
``operators`` holds the flattening, cleaning, layout and rendering steps as
DataFrame transformations, ``plans`` the table-level jobs built from them,
``streaming`` their incremental forms, and ``sinks`` the file and table
writers.
"""
