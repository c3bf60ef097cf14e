"""Extract the main content of web pages using a graphical model over each page's DOM tree."""
