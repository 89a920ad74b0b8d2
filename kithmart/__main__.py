from kithmart.cli import main

main()
